"""Small synthetic corpora for tests."""

import random

from tests.support import create_df

DOC_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "north": "sk ja ull fj ord vik en hus gr øn".split(),
    "south": "za mi ño lla que rro ci ón ba du".split(),
    "east": "ко ра мы ло ще ни ва ст ую дж".split(),
}


def generate_text(seed, num_words, language="north"):
    rng = random.Random(f"{seed} {language}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def documents(spark, texts):
    """Create a DataFrame of documents with sequential IDs starting at 0."""
    return create_df(spark, DOC_SCHEMA, enumerate(texts))


def with_clashing_columns(df, *names):
    """Add columns whose names collide with those the operators use internally."""
    internal_names = (
        "doc",
        "id",
        "value",
        "node",
        "key",
        "words",
        "fingerprint",
        "message",
        "_slice",
        *names,
    )
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in internal_names))


def brute_force_components(ids, is_linked):
    """Return each row's ID, degree and the minimum ID in its connected component, by checking all index pairs."""
    indices = range(len(ids))
    neighbors = [[j for j in indices if j != i and is_linked(i, j)] for i in indices]
    labels = list(ids)
    while (
        new_labels := [min(labels[j] for j in (i, *neighbors[i])) for i in indices]
    ) != labels:
        labels = new_labels
    return sorted(zip(ids, map(len, neighbors), labels))
