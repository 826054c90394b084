import platform
import re
from pathlib import Path

import numpy as np
import pytest

from aislewise.llm.tasks import release_memory


def get_resident_bytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        << 10
    )


@pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only glibc's heap can be trimmed"
)
def test_release_memory_trims_fragmented_heap():
    release_memory()
    arrays = [np.ones(1 << 16, np.uint8) for _ in range(1024)]
    rss_before = get_resident_bytes()
    arrays = arrays[15::16]
    release_memory()
    assert rss_before - get_resident_bytes() > 40 << 20
    assert all(array.all() for array in arrays)
