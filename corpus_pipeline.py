"""Corpus pipeline: language identification, quality filtering, near-deduplication, source mixing and tokenisation.

Each stage takes the Spark session, the previous stage's output and the source directory. All stages except the last
preserve the input columns, regardless of their names. Empty input produces empty output, and text is never
truncated. See each operator for its tie-breaking rules.
"""

import argparse
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from keepline.cli import OPTIONS, run_command, configure_job_parser
from keepline.llm.columns import filter_by_computed_column
from keepline.llm.jaccard import drop_near_duplicates
from keepline.llm.language import LanguageModel
from keepline.llm.mixing import expand_mixed_documents
from keepline.llm.queries import mix_by_word_count, tokenise
from keepline.llm.repetition import repetition_report
from keepline.sources.outputs import Outputs
from keepline.sources.progress import StageTracker
from keepline.sources.tables import TABLE_SUFFIX, read_table, table_path

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language covering at least half its words.

    The model is trained on rows with a ``lang`` label and scores every row by its text. If no row is labelled, the
    input is returned unchanged. Duplicate rows are kept or dropped together.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs
    return filter_by_computed_column(
        docs, model.predict("text"), lambda pred: pred["score"] >= MIN_LANGUAGE_SCORE
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null, short or repetitive text. Duplicate rows are kept or dropped together."""
    return filter_by_computed_column(
        docs, repetition_report("text"), lambda report: report["kept"]
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ``doc_id``. Rows with no id or no words are kept."""
    return drop_near_duplicates(docs)


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample documents to the target source weights, emitting each row at most twice.

    Rows with no words are dropped. A null source is treated as a separate source.
    """
    return expand_mixed_documents(mix_by_word_count(docs))


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Compute token ids and round-trip digests for every row, including duplicates. Null text has no token ids."""
    return tokenise(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("jaccard_join", keep_one_of_each_group),
    ("source_mix", mix_to_target_weights),
    ("bpe_round_trip", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result under its stage name and reading it back.

    Rerunning with the same ``output_dir`` skips completed stages and resumes from the first incomplete one.
    Resuming fails if the input table is different or has been modified.
    """
    writer = Outputs.of(spark, output_dir, "corpus_pipeline")
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text", "lang", "source"])
    tracker = StageTracker(writer, table_path(sf_dir, "documents"))

    def write_stage(
        name: str, stage: Callable[..., DataFrame], input_df: DataFrame
    ) -> None:
        writer.table(name, stage(spark, input_df, sf_dir))

    for name, stage in STAGES:
        tracker.finish(name + TABLE_SUFFIX, partial(write_stage, name, stage, docs))
        docs = read_table(spark, writer.folder, name)
    return docs


def main(argv: Sequence[str] | None = None) -> int:
    """Run the pipeline from the command line and return the exit status."""
    parser = argparse.ArgumentParser("corpus_pipeline")
    configure_job_parser(parser, run, {**OPTIONS, "sf_dir": OPTIONS["source_dir"]})
    return run_command(parser, argv)


if __name__ == "__main__":
    sys.exit(main())
