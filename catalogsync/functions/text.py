"""Column expressions for the text rules of the migration.

Every function takes and returns a Column, so callers apply them column-wide inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogsync import config

# Markup as the migration removes it: '<', one or more characters other than '>', then '>'.
HTML_TAG = "<[^>]+>"

# Word characters: Unicode letters, Unicode numbers and '_'.
WORD_CLASS = r"\p{L}\p{N}_"
# White space: U+0009 to U+000D, U+001C to U+001F, U+0085 and the Unicode separators.
SPACE_CLASS = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html(c: Column | str) -> Column:
    """Delete every markup match; NULL becomes ''. Nothing is trimmed or decoded."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), HTML_TAG, "")


def has_markup(c: Column | str) -> Column:
    return _col(c).rlike(HTML_TAG)


def slugify(c: Column | str) -> Column:
    """Drop what is neither a word character nor white space, then turn each white-space run
    into one '_'. Case is kept and nothing is trimmed."""
    kept = F.regexp_replace(_col(c), f"[^{WORD_CLASS}{SPACE_CLASS}]", "")
    return F.regexp_replace(kept, f"[{SPACE_CLASS}]+", "_")


def escape_compat(c: Column | str) -> Column:
    """Compat escaping: each ' becomes \\' and nothing else changes."""
    return F.replace(_col(c), F.lit("'"), F.lit("\\'"))


def escape_safe(c: Column | str) -> Column:
    """Escape for a single-quoted Spark SQL literal that reads back as the raw value.

    Backslash, quote, line feed and carriage return are escaped, and '${' becomes '$\\{' so
    that variable substitution cannot touch the literal."""
    out = _col(c)
    for raw, escaped in (("\\", "\\\\"), ("'", "\\'"), ("\n", "\\n"), ("\r", "\\r"), ("${", "$\\{")):
        out = F.replace(out, F.lit(raw), F.lit(escaped))
    return out


def quote_literal(c: Column | str) -> Column:
    return F.concat(F.lit("'"), escape_safe(c), F.lit("'"))


def quote_identifier(c: Column | str) -> Column:
    """Backtick-quote a name part, doubling any backtick inside it."""
    return F.concat(F.lit("`"), F.replace(_col(c), F.lit("`"), F.lit("``")), F.lit("`"))


def path_parts(c: Column | str) -> Column:
    """Split a qualified path on every '/', keeping empty parts."""
    return F.split(_col(c), "/", -1)


def catalog_from_path(c: Column | str) -> Column:
    """Third-last '/' segment of a qualified path, or NULL when it has fewer than three."""
    parts = path_parts(c)
    return F.when(F.size(parts) >= 3, F.try_element_at(parts, F.lit(-3)))


def schema_from_path(c: Column | str) -> Column:
    """Second-last '/' segment of a qualified path, or NULL when it has fewer than three."""
    parts = path_parts(c)
    return F.when(F.size(parts) >= 3, F.try_element_at(parts, F.lit(-2)))


def map_column_type(c: Column | str, mapping: dict[str, str] | None = None) -> Column:
    """Rename the exact type names in mapping (by default only 'varchar' to 'string')."""
    mapping = config.COLUMN_TYPE_MAP if mapping is None else mapping
    out = _col(c)
    expr = None
    for source, target in mapping.items():
        expr = (F.when(out == source, F.lit(target)) if expr is None
                else expr.when(out == source, F.lit(target)))
    return out if expr is None else expr.otherwise(out)


def fold_display_names(names: Column) -> Column:
    """Join display names with ', ' in order, repeats kept, where a value built so far of ''
    is replaced by the next name: [] gives '', ['', 'a', '', 'b'] gives 'a, , b'."""
    return F.aggregate(
        names, F.lit(""),
        lambda acc, x: F.when(acc == "", x).otherwise(F.concat(acc, F.lit(", "), x)),
    )


def quoted_label_list(labels: Column) -> Column:
    """Labels as one tag list: each wrapped in single quotes, raw, joined by ','."""
    return F.array_join(F.transform(labels, lambda x: F.concat(F.lit("'"), x, F.lit("'"))), ",")
