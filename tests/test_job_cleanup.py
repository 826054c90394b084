"""Batch jobs clean up their own intermediate results and leave other data intact."""

from pathlib import Path

import pytest

from aislewise.jobs.profiles import publish_profiles
from aislewise.jobs.recommendations import publish_recommendations
from aislewise.queries.inputs import Inputs
from aislewise.storage.scratch import shared_root


@pytest.mark.parametrize("job", [publish_profiles, publish_recommendations])
def test_scratch_cleanup_preserves_result_and_taxonomy(spark, data_dirs, tmp_path, job):
    inputs = Inputs(spark, data_dirs["awkward"])
    taxonomy = inputs.taxonomy
    scratch_dir = Path(shared_root(spark).removeprefix("file:"))
    paths_before = set(scratch_dir.iterdir())

    published = job(inputs.table("receipts"), taxonomy, str(tmp_path))
    assert paths_before and set(scratch_dir.iterdir()) == paths_before
    assert published.count() > 0 and taxonomy.products.frame.count() > 0
