import math
import posixpath
import re
import textwrap
from collections import Counter

import pytest

from aislewise.llm.license_templates import standard_templates
from aislewise.llm.licenses import scan_licenses
from aislewise.llm.queries import document_licenses
from tests.llm.corpora import (
    collect_and_validate,
    create_documents_df,
    make_edge_case_rows,
    generate_random_text,
    get_sample_dir,
    read_sample_rows,
)

TEMPLATES = standard_templates()
SAMPLE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "All-Rights-Reserved",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
}


def scan(spark, files, **options):
    rows = [(n, text, path) for n, (path, text) in enumerate(files)]
    results = collect_and_validate(
        scan_licenses(create_documents_df(spark, rows, "path string"), **options), rows
    )
    return sorted(results, key=lambda row: row.doc_id)


def count_terms(text):
    words = re.findall(r"\w+", text.lower())
    return Counter(words) + Counter(zip(words, words[1:]))


def test_detects_every_template_variant_in_an_embedded_comment(spark):
    expected, files = [], []
    for license_id, variants in TEMPLATES.items():
        for variant in variants:
            comment = textwrap.indent(textwrap.fill(variant, 60), " * ")
            files.append(
                (
                    f"src/{len(files)}.c",
                    f"{generate_random_text(1, 3000, 9)}\n{comment}\n{generate_random_text(2, 50)}",
                )
            )
            expected.append(license_id)
    extra_texts = [
        f"Copyright 2020 Example. All rights reserved.\n\n{TEMPLATES['BSD-3-Clause'][-1]}",
        TEMPLATES["MIT"][-1].replace(
            "the authors or copyright", "Example Ltd or other"
        ),
        "He was released under the terms of a deal, and lost his driving license in the end.",
    ]
    actual = scan(spark, [*files, *(("other.txt", text) for text in extra_texts)])
    assert [row.license for row in actual] == [*expected, "BSD-3-Clause", "MIT", None]


def test_similarity_is_tf_idf_cosine_with_corpus_document_frequencies(spark):
    template = "you may share this work and share it again"
    notice = template.replace("work", "text")
    texts = [notice, "you may go", "share this", "work"]
    doc_freq = Counter(term for text in texts for term in count_terms(text))

    def compute_tf_idf(text):
        return {
            term: (1 + math.log(count)) * (1 + math.log(5 / (1 + doc_freq[term])))
            for term, count in count_terms(text).items()
        }

    a = compute_tf_idf(template)
    b = compute_tf_idf(notice)
    cosine = (
        sum(a[t] * b.get(t, 0) for t in a)
        / math.hypot(*a.values())
        / math.hypot(*b.values())
    )
    files = [("f", text) for text in texts]
    actual = scan(spark, files, templates={"X": [template]}, min_similarity=0.7)
    assert [row.similarity for row in actual] == [
        pytest.approx(cosine),
        None,
        None,
        None,
    ]


def test_files_without_a_notice_inherit_from_nearest_license_file(any_scale):
    mit, apache, gpl = (
        TEMPLATES[license_id][-1] for license_id in ("MIT", "Apache-2.0", "GPL-3.0")
    )
    cases = [
        ("a/LICENSE", mit, "MIT", "a/LICENSE"),
        ("a/main.c", "plain", "MIT", "a/LICENSE"),
        ("/a//b/c/d/deep.c", None, "MIT", "a/LICENSE"),
        ("a/b/license.py", gpl, "GPL-3.0", "a/b/license.py"),
        ("a/lib/COPYING", "see the other file", "NOASSERTION", "a/lib/COPYING"),
        ("a/lib/Licence.md", apache, "Apache-2.0", "a/lib/Licence.md"),
        ("a/lib/x/y.c", "", "Apache-2.0", "a/lib/Licence.md"),
        ("a/library/y.c", "plain", "MIT", "a/LICENSE"),
        ("a/closed/LICENSE.txt", None, "NOASSERTION", "a/closed/LICENSE.txt"),
        ("a/closed/y.c", "plain", "NOASSERTION", "a/closed/LICENSE.txt"),
        ("ab/y.c", "plain", None, None),
        ("top.c", "plain", None, None),
    ]
    actual = scan(any_scale, [case[:2] for case in cases])
    assert [(row.license, row.license_path) for row in actual] == [
        case[2:] for case in cases
    ]
    assert all(
        row.inherited == (row.license_path not in (None, row.path)) for row in actual
    )


def test_handles_edge_case_rows_root_license_and_empty_input(spark):
    paths = ["x/y.txt", None, "", "/"]
    rows = [(*row, paths[n % 4]) for n, row in enumerate(make_edge_case_rows())]
    rows += [(1, TEMPLATES["ISC"][-1], "LICENSE")] * 2
    files_df = create_documents_df(spark, rows, "path string")
    for row in collect_and_validate(scan_licenses(files_df), rows):
        assert row.license == (None if row.path is None else "ISC")
    assert scan_licenses(files_df.limit(0)).collect() == []


def test_changed_version_changed_name_or_bare_copyright_is_not_misclassified(spark):
    header = TEMPLATES["GPL-2.0"][-1]
    cases = {
        header.replace("version 2", "version 1"): "GPL-1.0",
        header.replace("GNU", "GNU Library"): "LGPL-2.0",
        header.replace("version 2", "version 4"): "NOASSERTION",
        header.replace("GNU", "GNU Greater"): "NOASSERTION",
        TEMPLATES["Apache-2.0"][-1].replace("2.0", "1.1"): "NOASSERTION",
        f"Copyright 2020 Example. All rights reserved.\n\n{generate_random_text(1, 300)}": "NOASSERTION",
    }
    actual = scan(spark, [(f"{n}/LICENSE", text) for n, text in enumerate(cases)])
    assert [row.license for row in actual] == list(cases.values())


def test_report_matches_parent_directory_traversal(spark):
    report = document_licenses(spark, get_sample_dir("sf0.01")).collect()
    texts = dict(read_sample_rows("documents", "doc_id", "text", scale="sf0.01"))
    file_licenses = {
        r.path: license_id
        for r in report
        for notice, license_id in SAMPLE_NOTICES.items()
        if notice in texts[r.doc_id]
    }
    dir_licenses = {
        posixpath.dirname(path): file_licenses[path]
        for path in sorted(file_licenses, reverse=True)
    }
    assert len(report) == len(texts) and any(row.inherited for row in report)
    for row in report:
        directory = row.path
        while directory and directory not in dir_licenses:
            directory = posixpath.dirname(directory)
        assert row.license == file_licenses.get(row.path, dir_licenses.get(directory))
