"""Readers: raw log text, typed log Parquet, the app dictionary and table folders."""
