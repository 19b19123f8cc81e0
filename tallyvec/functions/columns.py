"""Column expressions shared by the operators.

Everything here is a plain ``pyspark.sql.functions`` expression, so it stays
inside whole-stage code generation (higher-order array functions excepted) and
can be pushed next to the scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default seed of every seeded operator (sampling, first centers, partitions).
DEFAULT_SEED = 1238164

# Dimension of each known point set; a point of another length is rejected.
POINT_LINE_DIMS = {"grid2": 2, "blobs8": 8, "shell16": 16}
POINT_VECTOR_DIMS = {"ring2": 2, "emb32": 32}
EMBEDDING_DIM = 64

# A decimal 64-bit record id: optional sign, ASCII digits, leading zeros allowed.
RECORD_ID_PATTERN = r"^[+-]?[0-9]+\z"
# A finite decimal coordinate: optional sign, digits with an optional point,
# optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Word separators of the corpus jobs: space, carriage return, line feed.
WORD_SEPARATORS = "[ \r\n]+"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seeded_hash(id_col: str | Column, seed: int = DEFAULT_SEED) -> Column:
    """h(id): lower-case hex MD5 of '<seed>:<id>'. Sorting by it is a seeded shuffle."""
    return F.md5(F.concat(F.lit(f"{seed}:"), col(id_col).cast("string")))


def part_of(id_col: str | Column, n_parts: int, seed: int = DEFAULT_SEED) -> Column:
    """part(id): first 8 hex digits of MD5('<seed>:part:<id>') as an unsigned int, mod n_parts."""
    digest = F.md5(F.concat(F.lit(f"{seed}:part:"), col(id_col).cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(head, F.lit(int(n_parts))).cast("int")


def bucket_of(id_col: str | Column, n_buckets: int) -> Column:
    """Non-negative remainder of an integer id divided by n_buckets."""
    return F.pmod(col(id_col), F.lit(int(n_buckets))).cast("int")


def salt_of(seed: int, n_buckets: int, *cols: str | Column) -> Column:
    """Seeded bucket in [0, n_buckets) that depends only on the given columns."""
    return F.pmod(F.xxhash64(F.lit(int(seed)), *[col(c) for c in cols]),
                  F.lit(int(n_buckets))).cast("int")


def squared_distance(a: str | Column, b: str | Column) -> Column:
    """Squared Euclidean distance, summed over coordinates from first to last."""
    diffs = F.zip_with(col(a), col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def distance(a: str | Column, b: str | Column) -> Column:
    """Euclidean distance between two equal-length double arrays."""
    return F.sqrt(squared_distance(a, b))


def words_of(text: str | Column) -> Column:
    """Non-empty pieces of a text between spaces, carriage returns and line feeds."""
    return F.filter(F.split(F.coalesce(col(text), F.lit("")), WORD_SEPARATORS, -1),
                    lambda w: w != "")


def rstrip_spaces(text: str | Column) -> Column:
    """The text without trailing U+0020 characters (no other white space)."""
    return F.rtrim(col(text), F.lit(" "))


def java_space_split(text: str | Column) -> Column:
    """Split at every single space and drop trailing empty pieces.

    An empty text gives one empty piece, a text of spaces only gives none, and
    null gives null. Tabs, carriage returns and everything else stay in pieces.
    """
    t = col(text)
    trimmed = rstrip_spaces(t)
    return (F.when(t.isNull(), F.lit(None))
            .when(t == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def comma_fields(line: str | Column) -> Column:
    """Split at commas and drop trailing empty fields, as '1,2,' gives two fields."""
    trimmed = F.regexp_replace(col(line), ",+\\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ",", -1))


def strip_white(s: str | Column) -> Column:
    """Remove ASCII white space around a field."""
    return F.regexp_replace(col(s), r"^[\s]+|[\s]+\z", "")


def is_finite(x: str | Column) -> Column:
    c = col(x)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def dims_column(dataset: str | Column, dims: dict[str, int]) -> Column:
    """The dimension of each row's dataset, null for an unknown dataset."""
    expr = None
    for name, d in dims.items():
        cond = col(dataset) == F.lit(name)
        expr = F.when(cond, F.lit(int(d))) if expr is None else expr.when(cond, F.lit(int(d)))
    return expr.otherwise(F.lit(None).cast("int"))
