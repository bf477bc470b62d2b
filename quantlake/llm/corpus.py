"""What the text operators share: words, and tables kept for several readers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quantlake.session import checkpoint_root

#: A word is a run of characters other than the six ASCII white space characters.
WORD = r"[^\x20\x09-\x0D]+"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8; NULL has none. ``bytes.split`` splits at exactly
    the characters that ``WORD`` leaves out."""
    return text.encode().split() if text else []


def hide_own_names(table: DataFrame) -> DataFrame:
    """Renames columns that start with an underscore, the names operators give to columns of their own."""
    return table.withColumnsRenamed({c: f"input {c}" for c in table.columns if c.startswith("_")})


def show_own_names(table: DataFrame) -> DataFrame:
    """Undoes :func:`hide_own_names`."""
    return table.withColumnsRenamed({c: c.removeprefix("input ") for c in table.columns if c.startswith("input _")})


def keep(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder.

    Later readers do not recompute it, and a lost executor cannot take it away.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()
