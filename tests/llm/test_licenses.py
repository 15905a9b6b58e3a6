import random
import re
from fractions import Fraction

import pytest

from kentro.llm.license_notices import TEMPLATES
from kentro.llm.licenses import scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    with_extra_columns,
)

# Synthetic sentences, some naming real licenses, mapped to their expected labels.
LABELLED_TEXTS = {
    "The MIT lab released a study of drivers under 25 who lost their license.": "",
    "All seats are reserved, and passengers have rights.": "",
    "The site runs under Apache 2.0, and the mail went cc by mistake.": "",
    "Copyright 2020. All rights\nreserved": "all-rights-reserved",
    "Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc",
    "Creative Commons Attribution-Non-Commercial-No Derivative Works 3.0": "cc-by-nc-nd",
    "Creative Commons Attribution 4.0 International": "cc-by",
    "CC BY 4.0": "cc-by",
    "CC BY-SA 3.0": "cc-by-sa",
    "CC BY-NC-SA 4.0, all sums divided by 4.0": "cc-by-nc-sa",
    "Text CC BY 4.0, pictures CC BY-ND 4.0": "cc-by,cc-by-nd",
    "Licensed under the Apache License, Version 2.0, or under the MIT license": "apache,mit",
    "This library is free software; you can redistribute it and/or modify it under the terms of "
    "the GNU Lesser General Public License as published by the Free Software Foundation": "lgpl",
}
SPDX_LABELS = {
    "AGPL-3.0-only": "agpl",
    "Apache-2.0": "apache",
    "BSD-3-Clause": "bsd",
    "CC-BY-4.0": "cc-by",
    "CC-BY-NC-4.0": "cc-by-nc",
    "CC-BY-NC-ND-4.0": "cc-by-nc-nd",
    "CC-BY-NC-SA-3.0": "cc-by-nc-sa",
    "CC-BY-ND-2.5": "cc-by-nd",
    "CC-BY-SA-4.0": "cc-by-sa",
    "CC0-1.0": "cc0",
    "GPL-2.0-or-later": "gpl",
    "ISC": "isc",
    "LGPL-2.1": "lgpl",
    "MIT": "mit",
    "MPL-2.0": "mpl",
    "Unlicense": "unlicense",
}


def detect_license_labels(spark, texts) -> dict[str, str]:
    rows = scan_licenses(documents(spark, enumerate(texts)).coalesce(2)).collect()
    return {
        row.text: ",".join(
            sorted({match.label for match in row.matches if not match.outranked})
        )
        for row in rows
    }


def test_matching_respects_word_order_and_prefers_most_specific_license(spark):
    spdx_texts = {
        f"// SPDX-License-Identifier: {name}": label
        for name, label in SPDX_LABELS.items()
    }
    assert (
        detect_license_labels(spark, LABELLED_TEXTS | spdx_texts)
        == LABELLED_TEXTS | spdx_texts
    )
    assert {*spdx_texts.values(), "all-rights-reserved"} == {
        label for label, _ in TEMPLATES
    }


def test_each_template_matches_only_its_own_license(spark):
    expected = {template: label for label, template in TEMPLATES}
    assert detect_license_labels(spark, expected) == expected


@pytest.mark.parametrize("token_words", [1, 3])
@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_containment_join_matches_brute_force(spark, threshold, token_words):
    rng = random.Random(14)

    def make_random_text(max_words: int) -> str:
        length = rng.randint(token_words, max_words)
        rate = 0.15 * token_words**2
        return " ".join(f"w{int(rng.expovariate(rate))}" for _ in range(length))

    def extract_ngrams(text: str) -> set[tuple]:
        return set(zip(*(text.split()[offset:] for offset in range(token_words))))

    templates = [("any", make_random_text(12)) for _ in range(40)]
    texts = {
        n: "".join(f"{make_random_text(25)}.\n" for _ in range(n % 6))
        for n in range(150)
    }
    docs = documents(spark, texts).coalesce(2)
    result = collect_by_id(
        scan_licenses(docs, templates, threshold, token_words=token_words)
    )
    for doc_id, text in texts.items():
        expected = []
        for block in re.finditer(r"[^.\n]+", text):
            for template_id, (label, template) in enumerate(templates):
                ngrams = extract_ngrams(template)
                containment = Fraction(
                    len(ngrams & extract_ngrams(block[0])), len(ngrams)
                )
                if containment >= Fraction(str(threshold)):
                    expected.append(
                        (label, template_id, *block.span(), float(containment), False)
                    )
        assert result[doc_id].matches == expected


def test_detects_license_notices_and_mentions(spark):
    texts = {
        1: "Über uns.\nThis is free and unencumbered\r\nsoftware released into the PUBLIC domain!",
        2: "MIT-License, mit  license; not submit license, nor mit",
        3: "license under the licensed version.\nApache 2.0",
        4: generate_text(random.Random(15), 200_000) + " general public license",
    }
    result = collect_by_id(scan_licenses(documents(spark, texts).coalesce(1)))
    assert [
        (match.label, match.start, match.containment) for match in result[1].matches
    ] == [("unlicense", 11, 1.0)]
    assert (result[2].n_words, result[2].mentions) == (9, [("mit", 0), ("mit", 2)])
    assert result[3].matches == result[3].mentions == []
    assert result[4].mentions == [("gpl", 200_000)]


@pytest.mark.parametrize(
    "block, expected", [("notice", {1}), ("paragraph", {1, 2}), ("document", {1, 2, 3})]
)
def test_long_template_matches_only_within_a_single_block(spark, block, expected):
    # Synthetic license text.
    clauses = [
        "Anyone may copy this work.",
        "Keep our names on it.",
        "There is no warranty.",
    ]
    texts = {
        n: sep.join(clauses) for n, sep in enumerate([" ", "\n", "\r\n\r\n"], start=1)
    }
    texts |= dict(enumerate([*clauses, *EDGE_CASE_TEXTS], start=4))
    docs = documents(spark, texts).coalesce(1)
    result = collect_by_id(scan_licenses(docs, [("own", texts[1])], block=block))
    assert {n: row.matches for n, row in result.items() if row.matches} == {
        n: [("own", 0, 0, len(texts[n]) - 1, 1.0, False)] for n in expected
    }


def test_handles_edge_case_rows(spark):
    docs = with_extra_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2]), "matches"
    )
    rows = scan_licenses(docs).collect()
    assert [row.n_words for row in rows] == [0, 0, 0, 1, 6, 1, 2000] * 2
    assert not any(row.matches or row.mentions for row in rows)
    assert scan_licenses(docs.limit(0)).collect() == []
