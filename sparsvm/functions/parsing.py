"""Column expressions that parse raw text lines.

Everything here is a built-in Spark expression (regular expressions and higher-order
array functions), so parsing runs inside the scan's stage with no shuffle and no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace of the vector format: space and every ASCII control character (tab included).
WHITESPACE = r"[\x00-\x20\x7F]"
# A decimal number with optional sign, fraction and exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
# One key:value token; anything after a second ':' is ignored.
TOKEN = r"^([+-]?[0-9]+):(" + NUMBER + r")(?::.*)?$"
DIGITS = r"^[0-9]+$"
# A token of most lines: spaces, a short key, and a value with nothing behind it.
PLAIN_TOKEN = r" ++[0-9]{1,9}+:[+-]?+[0-9]++(?:\.[0-9]*+)?+(?:[eE][+-]?+[0-9]++)?+(?= |\z)"
PLAIN_ID = r"^[0-9]{1,15}\z"


def evaluate_once(df, keep: list[str], *exprs: Column):
    """Select `keep` plus `exprs`, computed exactly once per row.

    The new columns are produced by a generator (inline of a one-element array), so
    the optimizer can neither collapse later projections into them nor push filters
    that use them below this point. Without this, a large parsing expression used in
    a filter and in the output is inlined, and evaluated, at every use.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*exprs))))


def plain_numbers(value: Column) -> Column:
    """The id and then every key and value of a line, or null unless all its tokens are plain.

    Most lines are, and built-in functions over the whole line read them several times
    faster than functions applied to one token after the other.
    """
    rest = F.regexp_replace(value, PLAIN_TOKEN, "")
    return F.when(rest.rlike(PLAIN_ID), F.split(value, "[ :]+").try_cast("array<double>"))


def plain_keys(numbers: Column) -> Column:
    return F.filter(numbers, lambda x, i: i % 2 == 1).cast("array<int>")


def plain_features(numbers: Column, keys: Column, max_index: int | None) -> Column:
    """Map of key to value, or null unless the keys ascend and none is above max_index."""
    fits = F.sort_array(F.array_distinct(keys)) == keys
    if max_index is not None:
        fits &= F.coalesce(F.array_max(keys) <= max_index, F.lit(True))
    return F.when(fits, F.map_from_arrays(keys, F.filter(numbers, lambda x, i: (i > 0) & (i % 2 == 0))))


def vector_tokens(value: Column) -> Column:
    """Tokens of a vector line: trimmed of whitespace, split on whitespace runs."""
    trimmed = F.regexp_replace(value, rf"^{WHITESPACE}+|{WHITESPACE}+$", "")
    return F.split(trimmed, rf"{WHITESPACE}+")


def vector_line_fields(toks: Column) -> list[Column]:
    """Parse the tokens of a sparse-vector line `ID k:v k:v ...`.

    Returns columns id_token, doc_id, entries and bad_tokens. entries holds one
    (k, p, v) struct per key:value token, sorted by key and, within a key, with the
    last occurrence first (p is the negated position), so taking the first entry of
    each key keeps the line's last value for it. `toks` must be a column reference.
    """
    kv = F.slice(toks, 2, F.size(toks) - 1)
    id_token = toks.getItem(0)
    doc_id = F.when(id_token.rlike(DIGITS), id_token.try_cast("bigint"))
    entries = F.array_sort(
        F.transform(
            kv,
            lambda t, i: F.struct(
                F.regexp_extract(t, TOKEN, 1).try_cast("int").alias("k"),
                (-i).alias("p"),
                F.regexp_extract(t, TOKEN, 2).try_cast("double").alias("v"),
            ),
        )
    )
    bad_tokens = F.size(F.filter(kv, lambda t: ~t.rlike(TOKEN)))
    return [
        id_token.alias("id_token"),
        doc_id.alias("doc_id"),
        entries.alias("entries"),
        bad_tokens.alias("bad_tokens"),
    ]


def last_value_per_key(entries: Column) -> Column:
    """Map of key to the last value written for it, from sorted (k, p, v) entries.

    Each entry is compared with the key before it, shifted in as a second array, so
    no lambda refers to a computed column: Spark would otherwise be free to inline
    the whole sorted array into the lambda and evaluate it once per element.
    """
    keys = F.transform(entries, lambda e: e["k"])
    prev = F.concat(F.array(F.lit(None).cast("int")), F.slice(keys, 1, F.greatest(F.size(keys) - 1, F.lit(0))))
    kept = F.zip_with(
        entries,
        prev,
        lambda e, pk: F.when(e.isNotNull() & (pk.isNull() | (pk != e["k"])),
                             F.struct(e["k"].alias("key"), e["v"].alias("value"))),
    )
    return F.map_from_entries(F.filter(kept, lambda x: x.isNotNull()))


def with_bias(features: Column) -> Column:
    """Set key 0 to 1.0, replacing any stored value; other entries are unchanged."""
    others = F.when(F.map_contains_key(features, 0), F.map_filter(features, lambda k, v: k != 0)).otherwise(features)
    return F.map_concat(F.create_map(F.lit(0), F.lit(1.0)), others)


def topic_fields(value: Column) -> list[Column]:
    """Parse a topic line `CODE ID ...` split on single U+0020 spaces.

    Empty fields at the end are dropped, so a trailing space is harmless while a
    leading or doubled space leaves an empty field in front of the id.
    """
    fields = F.split(F.regexp_replace(value, " +$", ""), " ")
    second = F.get(fields, 1)
    ok = (F.size(fields) >= 2) & second.rlike(DIGITS)
    doc_id = F.when(ok, second.try_cast("bigint"))
    valid = ok & doc_id.isNotNull()
    reason = (
        F.when(F.size(fields) < 2, F.lit("fewer than two fields"))
        .when(~second.rlike(DIGITS), F.lit("id is not decimal digits"))
        .when(doc_id.isNull(), F.lit("id out of range"))
    )
    return [
        valid.alias("valid"),
        F.when(valid, F.get(fields, 0)).alias("topic"),
        F.when(valid, doc_id).alias("doc_id"),
        reason.alias("reason"),
    ]
