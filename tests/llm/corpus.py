"""Text generators, reference implementations and assertions for corpus tests. All generated text is synthetic."""

import random
import re
from collections import Counter

import duckdb

from tests.compare import assert_same_rows
from tillstar.registry import load_expected_sql
from tillstar.sources.tables import table_path

DOCS_SCHEMA = "doc_id long, text string"


def random_words(count, seed, vocabulary=50_000):
    """Generate ``count`` random words. Duplicates are rare unless the vocabulary is small."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count, seed, vocabulary=50_000):
    return " ".join(random_words(count, seed, vocabulary))


def replace_random_words(text, num_edits, seed):
    """Return ``text`` with ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def tokenize_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def weighted_jaccard(left: Counter, right: Counter):
    return (left & right).total() / (left | right).total()


def reference_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def add_conflicting_columns(df, *names):
    """Add string columns whose names collide with the operators' internal columns."""
    internal_columns = ["row", "id", "node", "digest", "count", "bucket", "odd.name"]
    return df.selectExpr(
        "*",
        *(f"'mine' AS `{name}`" for name in dict.fromkeys([*internal_columns, *names])),
    )


def assert_query_matches_sql(spark, query, data_dir):
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW documents AS FROM '{table_path(data_dir, 'documents')}'"
    )
    actual = query(spark, data_dir)
    expected = connection.sql(load_expected_sql(query))
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.fetchall())
