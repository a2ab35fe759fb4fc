"""Intermediate tables of corpus jobs, kept where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from comanda.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result once to the shared work folder and read it back.

    Later steps then start from files instead of recomputing their input, also
    after an executor is lost.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
