"""Column-name normalisation for raw file headers and JSON keys.

Two rules:

* registry CSV headers -> snake_case: accents removed (NFKD, combining marks
  dropped), surrounding spaces stripped, lower-cased, and each space, ``.`` and ``-``
  turned into ``_`` one for one (runs are kept, so ``a - b`` becomes ``a___b``);
* flight JSON keys (CamelCase) -> snake_case: accents removed; an ``ICAO`` acronym
  is taken out and becomes the first word; the rest is split into words at each
  capital letter, at digit runs and at spaces/underscores; words are lower-cased and
  joined with ``_``.

Both are small per-name helpers.  Applied to a table they rename columns through
one ``toDF``; applied to the distinct keys of a dataset they run as a vectorised
pandas UDF over the (few) distinct names Spark has already reduced.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACRONYM = "ICAO"


def strip_accents(name: str) -> str:
    return "".join(ch for ch in unicodedata.normalize("NFKD", name) if not unicodedata.combining(ch))


def snake_header(name: str) -> str:
    """Registry header rule: ``Razão Social`` -> ``razao_social``, ``E-Mail`` -> ``e_mail``."""
    out = strip_accents(name).strip().lower()
    for ch in (" ", ".", "-"):
        out = out.replace(ch, "_")
    return out


def _words(text: str) -> list[str]:
    words: list[str] = []
    current = ""
    prev_digit = False
    for ch in text:
        if ch in " _":
            if current:
                words.append(current)
            current, prev_digit = "", False
            continue
        is_digit = ch.isdigit()
        starts = (ch.isupper() and not is_digit) or (is_digit != prev_digit and current != "")
        if starts and current:
            words.append(current)
            current = ""
        current += ch
        prev_digit = is_digit
    if current:
        words.append(current)
    return words


def camel_header(name: str) -> str:
    """Flight key rule: ``ICAOAeródromoOrigem`` -> ``icao_aerodromo_origem``, ``Gate2`` -> ``gate_2``."""
    plain = strip_accents(name)
    lead: list[str] = []
    if ACRONYM in plain:
        plain = plain.replace(ACRONYM, " ")
        lead = ["icao"]
    return "_".join(lead + [w.lower() for w in _words(plain)])


def check_unique_names(mapping: dict[str, str]) -> None:
    """Raise when two raw names map to one clean name or a clean name is empty."""
    seen: dict[str, str] = {}
    for raw, clean in mapping.items():
        if not clean:
            raise ValueError(f"column {raw!r} normalises to an empty name")
        if clean in seen:
            raise ValueError(f"columns {seen[clean]!r} and {raw!r} both normalise to {clean!r}")
        seen[clean] = raw


def rename_columns(df: DataFrame, rule) -> DataFrame:
    """Rename every column of ``df`` by ``rule`` in one projection, rejecting collisions."""
    mapping = {c: rule(c) for c in df.columns}
    check_unique_names(mapping)
    return df.toDF(*[mapping[c] for c in df.columns])


@F.pandas_udf(T.StringType())
def camel_header_udf(names: pd.Series) -> pd.Series:
    return names.map(lambda n: None if n is None else camel_header(n))


@F.pandas_udf(T.StringType())
def snake_header_udf(names: pd.Series) -> pd.Series:
    return names.map(lambda n: None if n is None else snake_header(n))
