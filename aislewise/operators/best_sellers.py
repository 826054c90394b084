"""Join items by product name to a catalog that is too large to broadcast.

A small part of a catalog accounts for most sales. The most frequent names are broadcast, up to the
size limit, and only the remaining items are shuffled. Frequent names missing from the catalog are
broadcast as well, so no hot key skews the shuffle join.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.sql import aggregate
from aislewise.scaling.joins import hint_shuffle_hash_if_small
from aislewise.scaling.limits import broadcast_bytes
from aislewise.scaling.sized import SizedFrame, measured, total_bytes

_SAMPLE_FRACTION = 0.1


def find_best_sellers(items: DataFrame, catalog: SizedFrame) -> DataFrame:
    """Return the most frequent products that fit the broadcast limit, left-joined to ``catalog``.

    Frequencies come from a sample, which affects an item's join strategy but never the result.
    """
    sample = items.select("product").sample(_SAMPLE_FRACTION, seed=0).dropna()
    counts = aggregate(sample, ["product"], "count(*) as sold")
    candidates = measured(
        counts.join(hint_shuffle_hash_if_small(catalog), "product", "left")
    )
    if candidates.fits_broadcast:
        return candidates.frame
    # Safe to collect: n items have fewer than sqrt(2n) distinct frequencies.
    tiers = sorted(
        aggregate(candidates.frame, ["sold"], total_bytes(candidates.frame)).collect(),
        reverse=True,
    )
    limit = broadcast_bytes(items.sparkSession)
    cumulative_sizes = accumulate(tier.bytes for tier in tiers)
    frequency_cutoff = next(
        tier.sold for tier, size in zip(tiers, cumulative_sizes) if size > limit
    )
    return candidates.frame.where(f"sold > {frequency_cutoff}")


def join_catalog(
    items: DataFrame, catalog: SizedFrame, best_sellers: DataFrame
) -> DataFrame:
    """Left-join ``items`` to ``catalog`` on ``product``. The items are scanned twice."""
    joined = items.join(F.broadcast(best_sellers), "product", "left")
    resolved = joined.where("sold is not null or product is null").drop("sold")
    unmatched = joined.where("sold is null and product is not null").select(
        *items.columns
    )
    return resolved.unionByName(
        unmatched.join(hint_shuffle_hash_if_small(catalog), "product", "left")
    )
