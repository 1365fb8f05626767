"""Helpers for small synthetic corpora, and a brute-force reference for connected components."""

import random

from pyspark.sql import functions as F

from riskspark.sources.tables import create_small_df

SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu", "sen", "lo", "ya"],
    "bb": ["sch", "ung", "ber", "ä", "ein", "pf", "ö"],
    "cc": ["жи", "до", "ра", "ст", "ов", "не", "ю"],
}


def generate_text(seed, num_words, language="aa"):
    """Generate seeded random text in one of three synthetic languages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 5)))
        for _ in range(num_words)
    )


def create_documents_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, text string")


def add_extra_columns(df, *names):
    """Add a literal column for each name, with the name as its value."""
    return df.withColumns({name: F.lit(name) for name in names})


def find_connected_components(items, has_edge):
    """Return the smallest index in each item's connected component, with edges defined by ``has_edge``."""
    roots = list(range(len(items)))
    for j in range(len(items)):
        for i in range(j):
            if roots[i] != roots[j] and has_edge(items[i], items[j]):
                low, high = sorted((roots[i], roots[j]))
                roots = [low if root == high else root for root in roots]
    return roots
