"""Stored cards after a new card dump, on made-up names."""

from deckframe.jobs import resolution
from deckframe.operators import catalog_update


def test_only_changed_names_move(spark):
    aliases = lambda **ids: spark.createDataFrame(list(ids.items()), "name_key string, oracle_id string")
    old, new = aliases(bog="o1", elf="o2", gone="o3"), aliases(bog="o1", elf="o9", fresh="o4")
    rows = [(1, 0, "Bog", None), (1, 1, "ELF", "o2"), (1, 2, "elf", "o9"), (1, 3, "elf", None), (2, 0, "Gone", "o3"),
            (2, 1, "fresh", "x"), (2, 2, "?", None)]
    cards = spark.createDataFrame(rows, "deck_id long, pos int, name string, oracle_id string")
    changes = catalog_update.changed_names(cards, old, new)
    assert sorted(map(tuple, catalog_update.count_rewrites(cards, changes).collect())) == [
        ("ELF", "o2", "o9", "moved", 1, 1), ("Gone", "o3", None, "lost", 1, 0), ("elf", "o2", "o9", "moved", 2, 1),
        ("fresh", None, "o4", "gained", 1, 1)]
    after = [r["oracle_id"] for r in catalog_update.with_new_ids(cards, changes).orderBy("deck_id", "pos").collect()]
    assert after == [None, "o9", "o9", "o9", "o3", "o4", None]
    assert catalog_update.changed_names(cards, old, old).count() == 0


def test_the_job_writes_all_card_rows(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    changes = resolution.apply_catalog_update(spark, tables, out_dir=f"{tmp_path}/run").collect()
    before, after = spark.read.parquet(f"{tables}/deck_cards.parquet"), spark.read.parquet(f"{tmp_path}/run/deck_cards")
    assert after.count() == before.count() and after.columns == before.columns
    assert before.exceptAll(after).count() == sum(r["rewritten"] for r in changes)
