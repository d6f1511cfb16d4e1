"""Finding license statements in texts with ordered signature rules, in built-in expressions and without a shuffle.

1. A rule is tried only where its keyword stands, on the few words around it. Most texts try no rule at all,
   and time is linear in a text's length however many statements it has.
2. Of the rules that match at one keyword, the first wins.
3. A detection is dropped if it lies inside a longer one, or if it otherwise overlaps one of an earlier rule.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    from_json,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_substr,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    translate,
    try_element_at,
    when,
)

from mapflow.llm.license_rules import (
    BASE_RULES,
    RULES,
    WORDS_AFTER,
    WORDS_BEFORE,
    Signature,
)
from mapflow.llm.text import sanitize_text

# Once A-Z are in lower case, a word is a run of ASCII letters and digits, and anything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULES_BY_KEYWORD_TYPE = "map<string, array<struct<regex: string, label: string, priority: int, confidence: double>>>"
# Each word is the keyword of at most one detection, so two that overlap are at most so far apart in the list.
_CONTEXT_WORDS = WORDS_BEFORE + WORDS_AFTER


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[Signature] = RULES,
    base_rules: Sequence[Signature] = BASE_RULES,
    text: str = "text",
) -> DataFrame:
    """Add what each whole text says about its license. Words are numbered from 0.

    * ``n_words``.
    * ``n_base``, ``first_word``, ``last_word`` and ``base_labels``: the places where a base rule matches, the
      lowest and highest word at which one starts, and their labels. Base matches are never suppressed.
    * ``detections``: the (``label``, ``first``, ``last``, ``priority``, ``confidence``) of the matches that stay.
    * ``labels``: those of the detections and the base matches. Labels are distinct, sorted and comma-joined.
    * ``score``: the highest confidence among them.

    A text without a match, be it null or empty, has no first or last word, empty labels and a score of 0.
    Each row is scanned by itself, repeated or not, and its other columns are not read.
    """
    keywords = sorted(
        {keyword for rule in (*rules, *base_rules) for keyword in rule.keywords}
    )
    words = regexp_extract_all(
        translate(sanitize_text(text), ascii_uppercase, ascii_lowercase),
        lit(WORD_PATTERN),
        0,
    )
    places = array_compact(
        transform("words", lambda word, place: when(word.isin(keywords), place))
    )
    scanned = (
        docs.select(struct("*").alias("doc"), words.alias("words"))
        .select(
            "doc",
            size("words").alias("n_words"),
            transform(places, _keyword_context).alias("sites"),
        )
        .withColumns(
            {
                "base": _match_rules(base_rules),
                "matches": _match_rules([*rules, *base_rules]),
            }
        )
        .withColumn("detections", _filter_detections(col("matches")))
    )
    base = col("base")
    found = concat("base", "detections")
    results = {
        "n_words": col("n_words").cast("bigint"),
        "n_base": size(base).cast("bigint"),
        "first_word": array_min(base["first"]),
        "last_word": array_max(base["first"]),
        "base_labels": _concat_distinct_labels(base["label"]),
        "labels": _concat_distinct_labels(found["label"]),
        "score": coalesce(array_max(found["confidence"]), lit(0.0)),
        "detections": col("detections"),
    }
    others = {
        name: col("doc")[name] for name in docs.columns if name.lower() not in results
    }
    return scanned.select(
        *(value.alias(name) for name, value in (others | results).items())
    )


def _keyword_context(place: Column) -> Column:
    """A keyword, its place, and the words around it, in which it is marked by an ``@``."""
    words = col("words")
    before = least(place, lit(WORDS_BEFORE))
    marked = concat(lit("@"), words[place])
    around = (
        F.slice(words, place - before + 1, before),
        marked,
        F.slice(words, place + 2, WORDS_AFTER),
    )
    context = concat_ws(" ", lit(""), *around, lit(""))
    return struct(
        words[place].alias("keyword"),
        place.cast("bigint").alias("place"),
        context.alias("context"),
    )


def _match_rules(rules: Sequence[Signature]) -> Column:
    """For each of the ``sites`` at which a rule matches, the first such rule and the words that it covers."""
    by_keyword = defaultdict(list)
    for priority, rule in enumerate(rules):
        for keyword in rule.keywords:
            by_keyword[keyword].append(
                {**rule._asdict(), "regex": rule.regex, "priority": priority}
            )
    gate = from_json(lit(json.dumps(by_keyword)), _RULES_BY_KEYWORD_TYPE)

    def first_match(site: Column) -> Column:
        tried = transform(
            try_element_at(gate, site["keyword"]),
            lambda rule: struct(
                rule.alias("rule"),
                regexp_substr(site["context"], rule["regex"]).alias("words"),
            ),
        )
        matched = F.slice(
            F.filter(tried, lambda attempt: attempt["words"].isNotNull()), 1, 1
        )
        return get(
            transform(
                matched, lambda attempt: _build_detection(site["place"], attempt)
            ),
            0,
        )

    return array_compact(transform("sites", first_match))


def _build_detection(place: Column, attempt: Column) -> Column:
    before, after = (
        regexp_count(substring_index(attempt["words"], "@", side), lit(" "))
        for side in (1, -1)
    )
    return struct(
        attempt["rule"]["label"].alias("label"),
        (place - before).alias("first"),
        (place + after).alias("last"),
        attempt["rule"]["priority"].alias("priority"),
        attempt["rule"]["confidence"].alias("confidence"),
    )


def _filter_detections(detections: Column) -> Column:
    def encloses(outer: Column, inner: Column) -> Column:
        is_longer = outer["last"] - outer["first"] > inner["last"] - inner["first"]
        return (
            is_longer
            & (outer["first"] <= inner["first"])
            & (outer["last"] >= inner["last"])
        )

    def suppresses(rival: Column, own: Column) -> Column:
        overlaps = (rival["first"] <= own["last"]) & (rival["last"] >= own["first"])
        return overlaps & (
            encloses(rival, own)
            | ((rival["priority"] < own["priority"]) & ~encloses(own, rival))
        )

    def stays(own: Column, index: Column) -> Column:
        rivals = F.slice(
            detections,
            greatest(index + 1 - _CONTEXT_WORDS, lit(1)),
            2 * _CONTEXT_WORDS + 1,
        )
        return ~exists(rivals, lambda rival: suppresses(rival, own))

    return F.filter(detections, stays)


def _concat_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")
