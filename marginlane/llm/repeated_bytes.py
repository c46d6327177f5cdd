"""Remove every long byte string that stands more than once in the corpus.

Suffixes are dealt to ranges by sampled splitters, sorted in each range, and
compared with their neighbours (see ``repeats``).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlane.llm.corpus import row_key, set_aside
from marginlane.llm.fingerprints import byte_symbols
from marginlane.llm.repeats import Repeats, covered, repeated_windows

CUT = "n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def remove_repeated_bytes(docs: DataFrame, window: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and the remaining bytes, ``kept``, to every row.

    A byte goes if a string of ``window`` bytes that covers it also starts
    anywhere else, in the same text or another; all copies go. Strings never
    cross texts and are judged on the input. Null texts are empty; repeated
    rows are copies of each other. Bytes are cut as they stand, so ``kept`` can
    begin or end within a character. Input columns of the new names are renamed
    ``_input_<n>_<name>``.
    """
    docs, _ = set_aside(docs, ["n_bytes", "n_removed", "n_spans", "kept", "_key", "doc", "spans"])
    docs = docs.withColumn("_key", row_key(docs, id_col, text_col))
    how = Repeats(byte_symbols, window, span=window // 4, gram=min(16, window // 8))
    texts = docs.select(F.col("_key").alias("doc"), F.lit(0).cast("bigint").alias("rank"), F.col(text_col).alias("text"))

    @F.pandas_udf(CUT)
    def cut(text: pd.Series, first: pd.Series, last: pd.Series) -> pd.DataFrame:
        rows = []
        for t, a, z in zip(text, first, last):
            t = t or b""
            runs = covered(a, z, window, len(t)) if len(t) >= window else []
            kept, done = [], 0
            for start, end in runs:
                kept.append(t[done:start])
                done = end
            kept = b"".join([*kept, t[done:]])
            rows.append((len(t), len(t) - len(kept), len(runs), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    found = docs.join(repeated_windows(texts, how), F.col("_key") == F.col("doc"), "left")
    parts = cut(F.col(text_col).cast("binary"), F.col("spans")["first"], F.col("spans")["last"])
    return found.withColumn("_cut", parts).select(*(F.col(f"`{c}`") for c in docs.columns if c != "_key"), "_cut.*")
