"""Results rebuilt from a stream whose files land over an hour, with a restart."""

import os

from orderlake.plans import catalog
from orderlake.schema import RESULT_FRAGMENT
from orderlake.streaming.result_stream import start_result_stream
from tests.compare import spark_rows

# minute of landing and the pieces (result, place, text), made up for the test
LANDINGS = [
    (0, [(1, 1, "}"), (1, 0, "{"), (2, 0, "[1")]),
    (5, [(2, 1, "]"), (2, 0, "[1"), (3, 1, "late")]),
    (30, [(4, 0, ""), (1, 0, "{"), (6, 0, None)]),
    (60, [(5, 0, "x"), (7, 1, "y")]),
]


def _land(spark, folder, staged, minute, pieces):
    rows = [(result, place, text, "dbo.get_orders", None) for result, place, text in pieces]
    path = f"{staged}/{minute}"
    schema = [RESULT_FRAGMENT[c] for c in ("result_id", "seq", "fragment", "procedure_name", "called_at")]
    spark.createDataFrame(rows, type(RESULT_FRAGMENT)(schema)).coalesce(1).write.parquet(path)
    name = next(n for n in os.listdir(path) if n.endswith(".parquet"))
    os.utime(f"{path}/{name}", (1_700_000_000 + 60 * minute,) * 2)
    os.makedirs(folder, exist_ok=True)
    os.rename(f"{path}/{name}", f"{folder}/{minute}.parquet")


def test_each_whole_result_is_passed_on_once(spark, tmp_dir):
    folder = f"{tmp_dir}/landing"

    def run():
        query, outputs = start_result_stream(
            spark, folder, f"{tmp_dir}/out", f"{tmp_dir}/checkpoint", max_files_per_trigger=1, partitions=2
        )
        query.awaitTermination()
        return outputs

    for landing in LANDINGS[:2]:
        _land(spark, folder, f"{tmp_dir}/staged", *landing)
    assert run().judged().count() == 0
    for landing in LANDINGS[2:]:
        _land(spark, folder, f"{tmp_dir}/staged", *landing)
    outputs = run()
    judged = sorted((r["result_id"], r["outcome"]) for r in outputs.judged().collect())
    assert judged == [(1, "late"), (1, "whole"), (2, "whole"), (3, "stale"), (4, "whole"), (6, "stale")]
    results = {r["result_id"]: (r["fragment_count"], r["document"]) for r in outputs.results().collect()}
    assert results == {1: (2, "{}"), 2: (2, "[1]"), 4: (1, ""), 5: (1, "x")}
    assert [len(r["pieces"]) for r in outputs.judged().where("outcome = 'stale'").collect()] == [1, 1]
    assert run().judged().count() == 6


def test_one_file_gives_the_results_of_the_batch(spark, data_dir):
    base = f"{data_dir}/odd"
    whole = catalog.reassemble_results(spark, base).where("complete").drop("complete")
    assert spark_rows(catalog.stream_reassemble_results(spark, base)) == spark_rows(whole)
