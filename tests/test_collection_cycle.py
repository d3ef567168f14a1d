"""A collection cycle and the run after it."""

from deckframe.jobs import discovery
from deckframe.plans import collection
from deckframe.sources import saved_files as sf


def test_the_next_run_continues(spark, data_root, tmp_path):
    tables, first, second = f"{data_root}/sf0.001", f"{tmp_path}/first", f"{tmp_path}/second"
    one = {r["deck_id"]: r for r in discovery.collection_cycle(spark, tables, out_dir=first).collect()}
    assert {r["state"] for r in one.values()} == {"saved", "fetched", "waiting"}
    assert sorted(r["pos"] for r in one.values()) == list(range(len(one)))
    waiting = {i for i, r in one.items() if r["state"] == "waiting"}
    assert {r["deck_id"] for r in discovery.fetch_frontier(spark, first).collect()} == waiting
    fetched = {i for i, r in one.items() if r["state"] == "fetched"}
    envelopes = sf.read_envelopes(spark.read.parquet(f"{first}/saved_files.parquet")).where("success").collect()
    assert fetched <= {e["deck_id"] for e in envelopes if e["deck_id"] == e["path_deck_id"] and f'"id":{e["deck_id"]}' in e["deck_data"].replace(" ", "")}

    (tmp_path / "first" / "deck_responses.parquet").symlink_to(f"{tables}/deck_responses.parquet")
    two = {r["deck_id"]: r for r in discovery.collection_cycle(spark, first, out_dir=second).collect()}
    assert {i: r["pos"] for i, r in two.items()} == {i: r["pos"] for i, r in one.items()}
    assert {i for i, r in two.items() if r["state"] == "waiting"} == waiting and all(r["seq"] is None for r in two.values())
    files = lambda run: {r["path"] for r in spark.read.parquet(f"{run}/saved_files.parquet").select("path").collect()}
    assert files(first) == files(second)
    assert tuple(spark.read.parquet(f"{second}/counts").first()) == (len(one), 0, len(one) - len(waiting), len(waiting))


def test_a_manifest_in_parts_reads_as_one(spark):
    ids = spark.createDataFrame([(i, str(i * 3)) for i in range(10)], "pos long, deck_id string")
    files = collection.manifest_files(ids, "manifests/all.json", "2024-07-01", part_ids=4)
    assert files.count() == 3
    got = sf.read_id_manifest(files, path="manifests/all.json").orderBy("pos").collect()
    assert [(r["pos"], r["deck_id"]) for r in got] == [(i, str(i * 3)) for i in range(10)]
