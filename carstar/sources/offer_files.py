"""Offer CSV files delivered as whole files: decoding, splitting and the column contract.

Each row of the ``csv_files`` table holds one delivered file. Decoding works per file
(every file picks its own encoding) and lines are split inside that row, so lines of
different files are never mixed and nothing but the file's own row is needed to read it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ten columns an offer file must carry, in staging order.
OFFER_FIELDS = (
    "brand",
    "model",
    "price_in_pln",
    "mileage",
    "gearbox",
    "engine_capacity",
    "fuel_type",
    "city",
    "voivodeship",
    "year",
)

# Field texts that stand for a missing value (besides the empty field).
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "None", "nan", "NaN", "<NA>", "#N/A")

# Bytes that Windows-1250 leaves undefined; a file holding one cannot be cp1250.
CP1250_UNDEFINED = "\x81\x83\x88\x90\x98"


def _cp1250_translation() -> tuple[str, str]:
    """Latin-1 characters of the upper byte half and their Windows-1250 meaning.

    Text decoded as Latin-1 holds one character per byte, so translating the upper
    half turns it into the Windows-1250 reading without a second decode.
    """
    latin, cp = [], []
    for b in range(0x80, 0x100):
        try:
            ch = bytes([b]).decode("cp1250")
        except UnicodeDecodeError:
            continue
        latin.append(chr(b))
        cp.append(ch)
    return "".join(latin), "".join(cp)


_LATIN_UPPER, _CP1250_UPPER = _cp1250_translation()


def decode_files(files: DataFrame) -> DataFrame:
    """Decode each file with the first of UTF-8, cp1250 and Latin-1 that reads it whole.

    Returns one row per file: ``file_name``, ``landed_at``, ``encoding`` and ``text``.
    A leading UTF-8 byte-order mark is dropped.
    """
    raw = F.col("content")
    as_utf8 = raw.cast("string")
    latin = F.decode(raw, "ISO-8859-1")
    utf8_ok = F.is_valid_utf8(as_utf8)
    cp_ok = ~latin.rlike(f"[{CP1250_UNDEFINED}]")
    encoding = F.when(utf8_ok, "utf-8").when(cp_ok, "cp1250").otherwise("latin-1")
    text = (
        F.when(utf8_ok, F.regexp_replace(as_utf8, "^\ufeff", ""))
        .when(cp_ok, F.translate(latin, _LATIN_UPPER, _CP1250_UPPER))
        .otherwise(latin)
    )
    return files.select("file_name", "landed_at", encoding.alias("encoding"), text.alias("text"))


#: One field of a line that starts with a comma: quoted, with doubled quotes inside, or up to the next comma.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'


def split_line(line: Column) -> Column:
    """The fields of a CSV line, however many it has, without their quotes."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(
        fields,
        lambda f: F.when(f.rlike(r'(?s)^".*"$'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )


def _missing_to_null(v: Column) -> Column:
    return F.when((v == "") | v.isin(*MISSING_TOKENS), F.lit(None).cast("string")).otherwise(v)


def split_files(decoded: DataFrame) -> DataFrame:
    """Split decoded files into a header and numbered lines, one row per file.

    Lines end at LF with a preceding CR removed. ``header`` holds the names of the first line,
    NULL where one is empty; ``lines`` holds ``(line_no, values)`` for every later non-empty line.
    """
    lines = F.split(F.col("text"), "\n", -1)
    numbered = F.transform(
        lines, lambda s, i: F.struct((i + 1).cast("int").alias("line_no"), F.regexp_replace(s, "\r$", "").alias("line"))
    )
    header_line = F.regexp_replace(F.element_at(lines, 1), "\r$", "")
    body = F.filter(numbered, lambda e: (e["line_no"] > 1) & (e["line"] != ""))
    return decoded.select(
        "file_name",
        "landed_at",
        "encoding",
        F.transform(split_line(header_line), lambda name: F.nullif(name, F.lit(""))).alias("header"),
        F.transform(body, lambda e: F.struct(e["line_no"].alias("line_no"), split_line(e["line"]).alias("values"))).alias("lines"),
    )


def _fields_map(header: Column, values: Column) -> Column:
    """Header name to field text, first occurrence of a name winning."""
    entries = F.transform(header, lambda name, i: F.struct(name.alias("key"), _missing_to_null(F.get(values, i)).alias("value")))
    kept = F.filter(entries, lambda e, i: e["key"].isNotNull() & (F.array_position(header, e["key"]) == i + 1))
    return F.map_from_entries(kept)


def scan_lines(split: DataFrame) -> DataFrame:
    """One row per data line: ``file_name, line_no, encoding, fields``.

    Lines are parsed inside their file's row and then unnested with ``inline``; the
    generator keeps later filters from being pushed into the parsing expressions.
    """
    per_line = F.transform(
        "lines", lambda x: F.struct(x["line_no"].alias("line_no"), _fields_map(F.col("header"), x["values"]).alias("fields"))
    )
    return split.select("file_name", "encoding", F.inline(per_line)).select("file_name", "line_no", "encoding", "fields")


def _required_rows(required) -> Column:
    """Each line's required fields by header position, NULL for missing values."""
    places = {r: (F.array_position(F.col("header"), r) - 1).cast("int") for r in required}
    return F.transform(
        "lines",
        lambda x: F.struct(
            x["line_no"].alias("line_no"), *[_missing_to_null(F.get(x["values"], places[r])).alias(r) for r in required]
        ),
    )


def csv_scan_encodings(files: DataFrame) -> DataFrame:
    """Decode every delivered file and split it into header-named fields per line."""
    return scan_lines(split_files(decode_files(files)))


def missing_columns(header: Column, required=OFFER_FIELDS) -> Column:
    """The required names absent from a header, in required order.

    Empty names are NULL, and ``array_contains`` answers NULL rather than false when a NULL is
    present, so NULLs are dropped first.
    """
    req = F.array(*[F.lit(r) for r in required])
    names = F.array_compact(header)
    return F.filter(req, lambda r: ~F.array_contains(names, r))


def csv_contract(files: DataFrame, required=OFFER_FIELDS) -> tuple[DataFrame, DataFrame]:
    """Check each file for the required columns.

    Returns ``(rows, rejected)``: one row per data line of an accepted file with the
    required fields as text and ``source = 'csv_offers'``, and one row per rejected
    file with the names it lacks.
    """
    return check_columns(decode_files(files), required)


def check_columns(decoded: DataFrame, required=OFFER_FIELDS) -> tuple[DataFrame, DataFrame]:
    """:func:`csv_contract` over files that are decoded already."""
    split = split_files(decoded).withColumn("missing", missing_columns(F.col("header"), required))
    rejected = split.where(F.size("missing") > 0).select("file_name", "landed_at", "missing")
    accepted = split.where(F.size("missing") == 0).drop("missing")
    rows = accepted.select("file_name", F.inline(_required_rows(required))).withColumn("source", F.lit("csv_offers"))
    return rows, rejected
