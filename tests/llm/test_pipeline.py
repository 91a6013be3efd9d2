"""The corpus pipeline on made-up documents with null and repeated ids."""

from __future__ import annotations

import corpus_pipeline

LEAK = ("the ferryman carried the old wooden lamp over the bridge before anyone in the village "
        "had time to wake and nobody saw the river rise again")


def test_each_stage_judges_rows_and_not_ids(spark, tmp_path):
    clean = [(i, f"Document {i} tells of {i * 7919} quite other things, such as w{i} and v{i * i}, "
                 f"which no one else had ever counted up to {i * 104729}.") for i in range(40)]
    rows = clean + [(None, "Nobody gave this clean text any number to be known by at all."),
                    (3, LEAK), (None, f"It began like this: {LEAK}. So it ended."),
                    (90, clean[5][1]), (91, clean[6][1]), (91, None), (92, "")]
    labels = [(i, 0) for i in range(40)]
    for name, data, ddl in (("documents", rows, "doc_id long, text string"),
                            ("labels", labels, "doc_id long, toxic int"),
                            ("benchmark", [(1, LEAK), (2, "quite other things")],
                             "item_id long, text string")):
        spark.createDataFrame(data, ddl).write.parquet(f"{tmp_path}/{name}.parquet")
    found = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert found.count(3) == 1 and found.count(None) == 1
    assert {i for i in found if i is not None} >= set(range(40)) - {5, 6} | {90}
    assert len(found) == 42
