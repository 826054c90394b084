"""Detect each file's licence from its own notice, falling back to the nearest ancestor licence file.

A notice can appear anywhere in a text and would be diluted in a whole-document vector. Passages that
overlap with the templates are therefore extracted as lines, paragraphs and longer spans, and each is
compared with every template by the cosine similarity of sparse unigram and bigram TF-IDF vectors.
Licences in a family differ by only a few words, so a template's name and version must match exactly.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    distinct_pairs,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
    run_start_mask,
    iter_slices,
)
from aislewise.llm.frames import left_join_results, unique_column_name
from aislewise.llm.license_templates import ALL_RIGHTS_RESERVED, standard_templates
from aislewise.llm.tasks import (
    iter_column_blocks,
    sum_over_partitions,
    sanitized_text,
    with_computed_columns,
)
from aislewise.llm.words import ALPHANUMERIC, TokenizedTexts, ngram_hashes
from aislewise.storage.scratch import materialize

UNRECOGNIZED = "NOASSERTION"
LICENSE_FILE = (
    r"(?i)^(un)?(licen[cs]e|copying)([-_][\w-]+(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)

_TERM_BITS = 20
# Maximum run of non-template words, such as a name or a year, allowed within a passage.
_MAX_GAP_WORDS = 8


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    min_similarity: float = 0.8,
    notices_cover_directory: bool = False,
) -> DataFrame:
    """Add ``license``, ``similarity``, ``license_path`` and ``inherited`` to ``(path, text)`` rows.

    A file's own notice takes precedence; if it has several, the one with the most matching text is
    used. Otherwise the file inherits from the licence file, such as LICENSE or COPYING.md, in the
    nearest ancestor directory that has one. Ties prefer recognised licences, then the smallest path.
    A licence file that matches no template, or only on its copyright line, yields ``NOASSERTION``.
    With no notice or licence file, the licence is null. With ``notices_cover_directory``, every file
    that has a notice counts as a licence file, which is useful for crawled sites.

    Paths are split on slashes, ignoring empty segments. A file with a null path inherits nothing.
    """
    matcher = TemplateMatcher(templates or standard_templates(), compute_idf(files))

    def detect_licenses(df: DataFrame) -> DataFrame:
        schema = "license string, similarity double"
        matched = with_computed_columns(
            df, sanitized_text(), lambda x: matcher.best(x, min_similarity), schema
        )
        is_unrecognized = F.nullif("license", F.lit(ALL_RIGHTS_RESERVED)).isNull()
        license_id = F.when(
            _is_license_file() & is_unrecognized, UNRECOGNIZED
        ).otherwise(F.col("license"))
        return matched.withColumn("license", license_id)

    detected = detect_licenses(files)
    nearest_col_name = unique_column_name(detected, "nearest")
    is_candidate = (
        F.col("path").isNotNull() if notices_cover_directory else _is_license_file()
    )
    license_files = detect_licenses(
        files.select("path", "text").where(is_candidate)
    ).dropna(subset="license")
    directories = _find_nearest_license_files(files, license_files).toDF(
        "directory", nearest_col_name
    )
    joined = left_join_results(detected, directories, {"directory": _directory()})

    has_own_license = F.col("license").isNotNull()
    nearest_file = F.col(nearest_col_name)
    results = {
        "license": F.coalesce("license", nearest_file.license),
        "similarity": F.when(has_own_license, F.col("similarity")).otherwise(
            nearest_file.similarity
        ),
        "license_path": F.when(has_own_license, F.col("path")).otherwise(
            nearest_file.path
        ),
        "inherited": ~has_own_license & nearest_file.isNotNull(),
    }
    return joined.withColumns(results).drop(nearest_col_name)


def compute_idf(files: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each hashed term across all texts."""
    size = (1 << _TERM_BITS) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(size)
        for texts in iter_column_blocks(batches):
            words = TokenizedTexts.of(texts, ALPHANUMERIC)
            terms = np.concatenate(
                [_terms(hashes) for hashes in _hash_unigrams_and_bigrams(words)]
            )
            np.add.at(
                counts, distinct_pairs(terms, np.tile(words.text_numbers, 2))[0], 1.0
            )
            counts[-1] += len(texts)
        return counts

    counts = sum_over_partitions(
        files.select(sanitized_text().alias("text")), count_partition, size
    )
    return (1 + np.log((1 + counts[-1]) / (1 + counts[:-1]))).astype(np.float32)


class TemplateMatcher:
    """Match texts against an inverted index of the templates' unit-length TF-IDF vectors."""

    def __init__(self, templates: Mapping[str, Sequence[str]], idf: np.ndarray) -> None:
        self._idf = idf
        self._licenses = pa.array(
            [key for key, texts in templates.items() for _ in texts]
        )
        template_texts = [text for texts in templates.values() for text in texts]
        words = TokenizedTexts.of(pa.array(template_texts), ALPHANUMERIC)
        if words.counts.min() < 3:
            raise ValueError("a template needs at least three words")
        unigrams, bigrams = _hash_unigrams_and_bigrams(words)
        self._pairs = np.unique(
            bigrams[expand_ranges(words.offsets[:-1], words.counts - 1)]
        )
        template_ids, terms, weights = self._vectors(
            unigrams, bigrams, words.offsets[:-1], words.counts
        )
        order = np.argsort(terms, kind="stable")
        self._template = template_ids[order]
        self._weight = (
            weights / np.sqrt(np.bincount(template_ids, weights**2))[template_ids]
        )[order]
        self._postings = lengths_to_offsets(
            np.bincount(terms, minlength=len(idf))
        ).astype(np.int32)

        required_keys = (words.text_numbers << 32 | _terms(bigrams))[
            _discriminative_bigram_mask(words)
        ]
        is_required = np.isin(template_ids << 32 | terms, required_keys)
        self._required = is_required[order]
        self._required_counts = np.bincount(template_ids, is_required)

    def best(self, texts: pa.Array, min_similarity: float) -> dict:
        """Return the ``license`` and ``similarity`` of each text's highest-scoring match, or null."""
        words = TokenizedTexts.of(texts, ALPHANUMERIC)
        unigrams, bigrams = _hash_unigrams_and_bigrams(words)
        starts, lengths = self._passages(words, bigrams)
        template_ids, similarities, scores = np.zeros((3, len(starts)))
        for chunk in iter_slices(lengths_to_offsets(lengths), 1 << 12):
            vectors = self._vectors(unigrams, bigrams, starts[chunk], lengths[chunk])
            template_ids[chunk], similarities[chunk], scores[chunk] = self._closest(
                *vectors
            )

        matches = np.flatnonzero(similarities >= min_similarity)
        text_ids = np.searchsorted(words.offsets, starts[matches], "right") - 1
        order = np.lexsort((starts[matches], -scores[matches], text_ids))
        top_matches = order[run_start_mask(text_ids[order])]
        best_passages = np.full(len(texts), -1)
        best_passages[text_ids[top_matches]] = matches[top_matches]
        best_passages = pa.array(best_passages, mask=best_passages < 0)
        return {
            "license": self._licenses.take(template_ids.astype(np.int64)).take(
                best_passages
            ),
            "similarity": pa.array(similarities).take(best_passages),
        }

    def _passages(
        self, words: TokenizedTexts, bigrams: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offset and length of each line, paragraph and span with 2+ template bigrams."""
        terms = _terms(bigrams)
        hits = np.flatnonzero(self._postings[terms] < self._postings[terms + 1])
        hits = hits[np.isin(bigrams[hits], self._pairs)]
        if not len(hits):
            return hits, hits
        newlines = np.flatnonzero(np.frombuffer(words.data, np.uint8) == ord("\n"))
        line_starts = np.searchsorted(words.starts, newlines)
        paragraph_starts = np.union1d(
            line_starts[~run_start_mask(line_starts)], words.offsets
        )

        passages = []
        for boundaries in (line_starts, paragraph_starts, words.offsets):
            segment_ids = np.searchsorted(boundaries, hits, "right")
            in_segment = segment_ids == np.searchsorted(boundaries, hits + 1, "right")
            positions = hits[in_segment]
            is_start = run_start_mask(segment_ids[in_segment])
            is_start[1:] |= np.diff(positions) > _MAX_GAP_WORDS + 2
            runs = run_offsets(np.cumsum(is_start))
            valid_runs = np.flatnonzero(np.diff(runs) >= 2)
            passages.append(
                np.stack(
                    [
                        positions[runs[valid_runs]],
                        positions[runs[valid_runs + 1] - 1]
                        + 2
                        - positions[runs[valid_runs]],
                    ]
                )
            )
        return distinct_pairs(*np.hstack(passages))

    def _vectors(
        self,
        unigrams: np.ndarray,
        bigrams: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passages' TF-IDF vectors as sparse ``(passage, term, weight)`` entries."""
        keys = [
            np.repeat(np.arange(len(starts)), count) << 32
            | _terms(hashes[expand_ranges(starts, count)])
            for hashes, count in ((unigrams, lengths), (bigrams, lengths - 1))
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        terms = keys & 0xFFFFFFFF
        return keys >> 32, terms, (1 + np.log(counts)) * self._idf[terms]

    def _closest(
        self, passage_ids: np.ndarray, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's closest template, with their cosine similarity and dot product."""
        norms = np.sqrt(np.bincount(passage_ids, weights**2))
        num_templates = len(self._licenses)
        counts = self._postings[terms + 1] - self._postings[terms]
        entries = expand_ranges(self._postings[terms], counts)
        flat_indices = (
            np.repeat(passage_ids, counts) * num_templates + self._template[entries]
        )
        products = np.repeat(weights, counts) * self._weight[entries]
        dots = np.bincount(flat_indices, products, len(norms) * num_templates).reshape(
            -1, num_templates
        )
        required_hits = np.bincount(
            flat_indices, self._required[entries], dots.size
        ).reshape(dots.shape)
        dots *= required_hits == self._required_counts
        return (
            dots.argmax(axis=1),
            (dots.max(axis=1) / norms).round(9),
            dots.max(axis=1),
        )


def _find_nearest_license_files(
    files: DataFrame, license_files: DataFrame
) -> DataFrame:
    """For each directory containing files, find the nearest licence file in it or an ancestor.

    Directories rather than files are joined to their ancestors, so a huge directory is one row.
    """
    candidate = F.struct(
        (F.col("license") == UNRECOGNIZED).alias("unknown"),
        "path",
        "license",
        "similarity",
    )
    by_directory = license_files.groupBy(_directory().alias("ancestor"))
    directory_licenses = by_directory.agg(F.min(candidate).alias("file"))
    directories = (
        files.where("path is not null")
        .select(_directory().alias("directory"))
        .distinct()
    )
    parts = F.array_remove(F.split("directory", "/"), "")
    ancestors = directories.select(
        "directory", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth")
    )
    ancestors = ancestors.withColumn(
        "ancestor", F.expr("substring_index(directory, '/', depth)")
    )
    ancestor_licenses = ancestors.join(materialize(directory_licenses), "ancestor")
    return ancestor_licenses.groupBy("directory").agg(F.max_by("file", "depth"))


def _path_parts() -> Column:
    return F.array_remove(F.split("path", "/"), "")


def _directory() -> Column:
    parts = _path_parts()
    return F.array_join(
        F.slice(parts, 1, F.greatest(F.array_size(parts) - 1, F.lit(0))), "/"
    )


def _is_license_file() -> Column:
    return F.try_element_at(_path_parts(), F.lit(-1)).rlike(LICENSE_FILE)


def _discriminative_bigram_mask(words: TokenizedTexts) -> np.ndarray:
    """Flag the bigrams that distinguish licences: those starting with 'GNU' or ending in a number."""
    tokens = words.spellings().to_pylist()
    text_ids = words.text_numbers
    mask = [first == b"gnu" or second.isdigit() for first, second in pairwise(tokens)]
    return np.append(mask & (text_ids[1:] == text_ids[:-1]), False)


def _hash_unigrams_and_bigrams(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    hashes = words.hashes()
    return hashes, ngram_hashes(hashes, words.offsets, 2)


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _TERM_BITS)).view(np.int64)
