"""Executors have neither this package nor its folder; the script runs in a process and a folder of its own."""

import os
import subprocess
import sys
from pathlib import Path

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import functions as F
from tripkit.session import build_session
import corpus_pipeline
from tripkit.llm import language, licences, line_quality, toxicity, vector_codes, word_runs

spark = build_session("local[2]", shuffle_partitions=2)
spark.sql("select id as doc_id, concat('plain words about number ', id, if(id % 3 = 0, ' you fool.', '.'), repeat(' more', int(id % 7))) as text, 'en' as lang, "
          "if(id % 2 = 0, 'web', 'book') as source, 30 as n_chars from range(90)").write.parquet("documents.parquet")
spark.sql("select id as doc_id, int(id % 3 = 0) as toxic, int(id % 7 < 4) as quality from range(90)").write.parquet("labels.parquet")
spark.sql("select 'b1' as item_id, 'some words that are nowhere else' as text").write.parquet("benchmark.parquet")
spark.sql("select id as vec_id, 1 as label, array(float(id), 1f, 2f, 3f) as embedding from range(90)").write.parquet("embeddings.parquet")
for query in (toxicity.document_toxicity, language.document_languages, licences.document_licences,
              line_quality.document_quality_scores, vector_codes.vector_codes):
    assert query(spark, ".").count() == 90, query
assert word_runs.collapse_runs(spark.read.parquet("documents.parquet")).count() == 90
assert corpus_pipeline.run(spark, ".").count() > 0
print("all ran")
"""


def test_models_travel_to_executors_that_lack_the_package(tmp_path):
    repo = str(Path(__file__).parents[2])
    free = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=repo)], cwd=tmp_path, env=free, capture_output=True, text=True, timeout=600)
    assert "all ran" in done.stdout, done.stderr[-3000:]
