"""The card catalog in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def read_card_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog cards with face names and a ``valid`` flag.

    Cards without an ``oracle_id`` are kept and flagged so callers can report
    them; ``catalog_pos`` keeps file order for the last-wins collision rule.
    """
    faces = F.coalesce(F.col("card_faces"), F.array().cast("array<struct<name:string>>"))
    return catalog.select(
        "catalog_pos", "oracle_id", "name", "printed_name",
        F.filter(F.transform(faces, lambda f: f["name"]), lambda n: n.isNotNull()).alias("face_names"),
        F.coalesce((F.col("oracle_id").isNotNull()) & (F.col("oracle_id") != ""), F.lit(False)).alias("valid"),
    )
