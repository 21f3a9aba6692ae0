"""Column expressions over JSON documents held as Spark ``VARIANT`` values.

A response body is parsed once into a Variant; every later step reads paths out of it. Variant
keeps the three cases a document check needs apart: an absent key is SQL NULL, a JSON ``null``
is a non-NULL Variant holding null, and text that does not parse gives NULL from
``try_parse_json``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_body(body: Column) -> Column:
    """Parse JSON text into a Variant; NULL when the text is NULL or not exactly one JSON value.

    The parser stops at the end of the first value. Parsed as the first of two array elements, a
    value with anything behind it either fails or makes the array longer.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",0]")))
    alone = F.transform(F.array(pair), lambda p: F.when(
        F.variant_get(p, "$[1]", "variant").isNotNull() & F.variant_get(p, "$[2]", "variant").isNull(),
        F.variant_get(p, "$[0]", "variant")))
    return F.element_at(alone, 1)


def is_json_object_text(body: Column) -> Column:
    """True when the first non-blank character of the text opens a JSON object."""
    return F.regexp_like(body, F.lit(r"^\s*\{"))


def key_value(doc: Column, key: str) -> Column:
    """The Variant under a top-level key: SQL NULL when absent, a Variant null for JSON null."""
    return F.variant_get(doc, "$." + key, "variant")


def key_present(doc: Column, key: str) -> Column:
    return key_value(doc, key).isNotNull()


def key_is_json_null(doc: Column, key: str) -> Column:
    return F.is_variant_null(key_value(doc, key))


def path_as(doc: Column, path: str, dtype: str) -> Column:
    """Typed value at a JSON path; NULL when absent. A value that cannot be cast raises."""
    return F.variant_get(doc, path, dtype)


def path_try_as(doc: Column, path: str, dtype: str) -> Column:
    """Typed value at a JSON path; NULL when absent or not castable."""
    return F.try_variant_get(doc, path, dtype)


def object_of(entries: Iterable[tuple[str, Column]]) -> Column:
    """A Variant object holding the given keys whose value is not SQL NULL.

    Keys whose value is SQL NULL (absent in the source) are left out, while Variant nulls (JSON
    null in the source) are kept, so pruning never invents or drops a key.
    """
    parts: list[Column] = []
    for key, value in entries:
        parts.extend([F.lit(key), value])
    as_map = F.map_from_arrays(
        F.array(*parts[0::2]), F.array(*parts[1::2])
    )
    present = F.map_filter(as_map, lambda k, v: v.isNotNull())
    return F.to_variant_object(present)


def keep_keys(doc: Column, keep: Iterable[str], optional: Iterable[str] = ()) -> Column:
    """Prune a document to its kept top-level keys, subtrees untouched.

    Every key of ``keep`` is expected to be present (callers reject documents that miss one);
    keys of ``optional`` are kept only when present.
    """
    keys = list(keep) + [k for k in optional if k not in keep]
    return object_of((k, key_value(doc, k)) for k in keys)


def rotate_history(doc: Column, keys: Iterable[str], current: str = "categories",
                   history: str = "past_categories", label: str = "era",
                   values: str = "categories") -> Column:
    """Turn "current list + lists held up to each label" into "original list + lists held after".

    With history ``[(e1, T1), ..., (en, Tn)]`` and current list ``C`` the result has current list
    ``T1`` and history ``[(e1, T2), ..., (en, C)]``. Labels stay in place, the lists rotate left,
    nothing is sorted, and an empty history leaves the document as it is. ``keys`` are the
    document's top-level keys (a pruned document); absent ones stay absent. Rotation is not
    idempotent: apply it exactly once.
    """
    hist = F.variant_get(doc, "$." + history, "array<variant>")
    n = F.size(hist)
    cur = key_value(doc, current)

    def after(entry: Column, i: Column) -> Column:
        nxt = F.when(i + 1 < n, F.variant_get(F.get(hist, i + 1), "$." + values, "variant")).otherwise(cur)
        return object_of([(label, F.variant_get(entry, "$." + label, "variant")), (values, nxt)])

    rotated = {
        history: F.to_variant_object(F.transform(hist, after)),
        current: F.variant_get(F.get(hist, F.lit(0)), "$." + values, "variant"),
    }
    rebuilt = object_of((k, rotated.get(k, key_value(doc, k))) for k in keys)
    return F.when(n > 0, rebuilt).otherwise(doc)


def document_json(doc: Column) -> Column:
    """Serialise a Variant document to JSON text (object keys come out sorted)."""
    return F.to_json(doc)


# Strings, numbers and what stands between them, in JSON text.
_TOKENS = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|-?[0-9][0-9.E-]*+|[^"0-9-]++'
_FLOATING = r"[0-9]E-?[0-9]|[0-9]\.0(?:[,}\]]|$)"


def _plain_number(number: Column) -> Column:
    """A JSON number written out without an exponent and without closing zeros behind the point."""
    whole, part = F.regexp_extract(number, r"^-?([0-9]+)", 1), F.regexp_extract(number, r"\.([0-9]+)", 1)
    digits = F.regexp_replace(F.concat(whole, part), "^0+", "")
    kept = F.regexp_replace(digits, "0+$", "")
    power = F.coalesce(F.regexp_extract(number, r"E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0)) - F.length(part) + F.length(digits) - F.length(kept)
    padded = F.lpad(kept, F.greatest(F.length(kept), 1 - power), F.lit("0"))
    point = F.concat(F.left(padded, F.length(padded) + power), F.lit("."), F.right(padded, -power))
    sign = F.when(number.startswith("-"), "-").otherwise("")
    return F.when(kept == "", "0").when(power >= 0, F.concat(sign, kept, F.repeat(F.lit("0"), power))).otherwise(F.concat(sign, point))


def canonical_json(doc: Column) -> Column:
    """JSON text that is equal for equal JSON values: keys sorted, every number written out the same way.

    Only numbers that came with an exponent are held as floating-point values and need to be written anew.
    """
    def respelt(text: Column) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(_TOKENS), F.lit(0))
        return F.array_join(F.transform(tokens, lambda t: F.when(t.rlike("^-?[0-9]"), _plain_number(t)).otherwise(t)), "")

    text = document_json(doc)
    return F.when(text.rlike(_FLOATING), respelt(text)).otherwise(text)
