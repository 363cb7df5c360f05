"""Small test corpora and reference implementations. All texts are synthetic."""

from tillroll.common.frames import create_small_df

# Edge cases that every operator must handle. The last one is longer than a slice.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "x",
    "12345 ?!",
    "nul\x00 inside, a\u00a0hard space, ▁ a marker and \u0301 a lone accent",
    "İSTANBUL ΟΔΟΣ Straße 中文 😀😀 <|endoftext|> <s> </s>",
    "  two  spaces \n\n and an end ",
    "a" * 5000,
    "the long text goes on and on. " * 80_000,
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
_STOP_WORDS = "the of and to in is that for with was".split()


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame with multiple partitions from the given rows."""
    return create_small_df(spark, list(rows), schema).repartition(3)


def documents(spark, texts):
    return table(spark, enumerate(texts))


def word(rng):
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def generate_prose(rng, n_words):
    """Generate a mix of synthetic words and English stop words, with occasional full stops."""
    words = (
        rng.choice(_STOP_WORDS) if rng.random() < 0.35 else word(rng)
        for _ in range(n_words)
    )
    return " ".join(token + "." * (rng.random() < 0.1) for token in words)


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def brute_force_components(ids, are_linked):
    """Map each ID to (minimum ID in its connected component, degree) by comparing all pairs."""
    neighbours = {a: [b for b in ids if a != b and are_linked(a, b)] for a in ids}
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (current := stack.pop()) not in component_ids:
                component_ids[current] = start
                stack += neighbours[current]
    return {node: (component_ids[node], len(neighbours[node])) for node in ids}
