import random
import re

import pytest

from mapflow.llm.license_rules import BASE_RULES, RULES, Signature
from mapflow.llm.licenses import scan_licenses
from tests.llm.corpus import DOC_SCHEMA, documents, with_clashing_columns
from tests.support import create_df, physical_plan, collect_sorted_tuples

BASE_COLUMNS = ("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "SPDX-License-Identifier: GPL-2.0-or-later": "gpl-2.0-or-later",
    "GNU Lesser General Public License v2.1": "gpl,lgpl-2.1",
    "the GNU Affero General Public Licence": "agpl",
    "GNU General Public License as published by the Free Software Foundation, either version 3 of the License,"
    " or (at your option) any later version": "gpl,gpl-3.0-or-later",
    "Dual: GPLv3 and BSD 3-Clause License": "bsd-3-clause,gpl-3.0",
    "Licensed under CC BY-NC 4.0.": "cc-by-nc-4.0",
    "Creative Commons Attribution-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "https://creativecommons.org/licenses/by-nd/3.0/": "cc-by-nd-3.0",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "This is free and unencumbered software released into the public domain.": "unlicense",
    "No part may be reproduced in any form without prior written permission. Tous droits réservés.": "proprietary",
    "Er kam mit einer Lizenz, and an Apache flew over the general public.": "",
}


def base_places(no, text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    phrases = {
        "mit": ["mit", "license"],
        "apache": ["apache", "license"],
        "gpl": ["general", "public", "license"],
    }
    matches = [
        (pos, label)
        for pos in range(len(words))
        for label, phrase in phrases.items()
        if words[pos : pos + len(phrase)] == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        no,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_rule_positions_match_brute_force(spark):
    rng = random.Random(5)
    words = "MIT mit mİt apache General public license LICENSE licenses ümit \N{KELVIN SIGN} 7".split()
    separators = [" ", " ", " ", "\n", "_", "@", "-/", "\xa0", "\0"]
    texts = [
        "".join(rng.choice(words) + rng.choice(separators) for _ in range(i % 60))
        for i in range(300)
    ]
    texts.append("general public license")
    assert collect_sorted_tuples(
        scan_licenses(documents(spark, texts)), *BASE_COLUMNS
    ) == list(map(base_places, range(301), texts))


def test_assigns_most_specific_labels_to_notices(spark):
    assert (
        dict(
            collect_sorted_tuples(
                scan_licenses(documents(spark, NOTICES)), "text", "labels"
            )
        )
        == NOTICES
    )


def test_resolves_overlaps_by_containment_then_priority(spark):
    patterns = {
        "inner": "@b",
        "first": "c @d",
        "outer": "@a b c",
        "second": "d @e",
        "shadowed": "@d e",
    }
    rules = [Signature(label, pattern, 0.5) for label, pattern in patterns.items()]
    scanned_df = scan_licenses(documents(spark, ["a b c", "c d e", "b x a b c"]), rules)
    assert collect_sorted_tuples(
        scanned_df, "doc_id", "detections.label", "detections.first", "detections.last"
    ) == [
        (0, ["outer"], [0], [2]),
        (1, ["first"], [0], [1]),
        (2, ["inner", "outer"], [0, 2], [0, 4]),
    ]


def test_all_rules_are_evaluated_and_compile(spark):
    keywords = " x ".join(
        keyword for rule in (*RULES, *BASE_RULES) for keyword in rule.keywords
    )
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 300
    assert "wtfpl" in scan_licenses(documents(spark, [keywords])).first().labels
    with pytest.raises(ValueError, match="one whole word"):
        scan_licenses(documents(spark, []), [Signature("x", "@licen[sc]e", 1.0)])


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "x" * 10**6 + " MIT license" * 5000),
        *[(None, "mit license")] * 2,
    ]
    scanned_df = scan_licenses(
        with_clashing_columns(
            create_df(spark, DOC_SCHEMA, rows), "labels", "sites", "base"
        )
    )
    assert collect_sorted_tuples(
        scanned_df, *BASE_COLUMNS, "labels", "score", "words"
    ) == [
        *[(None, 2, 1, 0, 0, "mit", "mit", 0.7, "extra")] * 2,
        *[(doc_id, 0, 0, None, None, "", "", 0, "extra") for doc_id in (1, 2)],
        (3, 10_001, 5000, 1, 9999, "mit", "mit", 0.7, "extra"),
    ]
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_tokenizes_once_without_python_udf_or_shuffle(spark):
    plan = physical_plan(
        scan_licenses(spark.range(3).selectExpr("string(id) AS text")).drop(
            "detections"
        )
    )
    assert plan.count("regexp_extract_all(translate") == 1
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
