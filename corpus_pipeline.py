"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate and encode.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, from which it reads any
additional inputs. All stages except the last preserve their input columns.

    spark-submit corpus_pipeline.py CORPUS OUTPUT
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casklake.llm import decontamination, line_dedup, piece_encoding, simhash, toxicity
from casklake.llm.corpus import Corpus
from casklake.llm.piece_model import PieceModel
from casklake.llm.queries import table, toxicity_model
from casklake.session import start_session
from casklake.sources.location import Location
from casklake.sources.scratch import materialize, release, shuffle_files_freed

log = logging.getLogger(__name__)


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels. Null and empty texts are kept."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate chunks of lines, update ``n_chars``, and drop documents that become empty.

    Texts that are already null or empty pass through unchanged.
    """
    corpus = Corpus(docs)
    deduplicated_df = line_dedup.remove_repeated_chunks(
        corpus.rows.select(corpus.doc_id, "*")
    )
    filtered_df = deduplicated_df.filter(
        (F.col("n_lines_removed") == 0) | (F.col("text") != "")
    )
    length_columns = {
        name: F.length("text").cast(dtype)
        for name, dtype in docs.dtypes
        if name == "n_chars"
    }
    return corpus.unpack(filtered_df, length_columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates share a cluster, as do all texts with no words."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram of a benchmark item, or an entire shorter item. Null texts are kept."""
    return decontamination.drop_contaminated_docs(
        docs, table(spark, sf_dir, "benchmark"), window=10
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize ``text`` and replace it with ``ids``, ``n_tokens`` and ``round_trip``. Null text yields null ``ids``."""
    return piece_encoding.encode(docs, PieceModel.load()).drop("text")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in shared storage."""
    docs = table(spark, sf_dir, "documents")
    with shuffle_files_freed(spark):
        for _, stage in STAGES:
            previous_docs, docs = docs, materialize(stage(spark, docs, sf_dir))
            release(previous_docs)
    return docs


def publish(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Like :func:`run`, but save each stage's result to a subdirectory of ``output`` named after the stage.

    A result is renamed into place only once fully written, and stages with an existing result are skipped.
    An interrupted job therefore resumes where it stopped, and a changed corpus requires a new ``output``.
    """
    docs = table(spark, sf_dir, "documents")
    output_root = Location(spark, output)
    with shuffle_files_freed(spark):
        for stage_name, stage in STAGES:
            result_dir = output_root / stage_name
            if not result_dir.exists():
                temp_dir = output_root.new_folder(f"_{stage_name}")
                stage(spark, docs, sf_dir).write.parquet(str(temp_dir))
                temp_dir.rename_to(result_dir)
            docs = spark.read.parquet(str(result_dir))
            log.info("%d documents are left after %s", docs.count(), stage_name)
    return docs


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "output",
        help="folder for the result of each stage; name it again to resume a stopped job",
    )
    args = parser.parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    publish(start_session(), args.corpus, args.output)


if __name__ == "__main__":
    main()
