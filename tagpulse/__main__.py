"""Command line: run the ingest job, the report job or the leaderboard export.

    python -m tagpulse ingest  --dump posts.xml --out tables/
    python -m tagpulse reports --dump posts.xml --out reports/ [--top 100] [--overwrite]
    python -m tagpulse reports --tables warehouse/ --out reports/
    python -m tagpulse reports --ingested tables/ --out reports/
    python -m tagpulse export  --tables warehouse/ --out leaderboard/ [--overwrite]
    python -m tagpulse stream  --source incoming/ --out live/ --checkpoint cp/ [--once]
    python -m tagpulse compact --out live/

``--dump`` is a posts.xml file or folder (``--dump-format parquet`` for lines
stored as a ``value`` column); ``--tables`` is a folder holding the parquet
tables ``question_posts`` and ``answer_posts``; ``--ingested`` is the output
folder of an earlier ``ingest`` run. ``stream`` keeps ``live/tables`` (questions,
answers, rejects) and ``live/stats`` (monthly statistics) current while dump
files arrive in ``incoming/``; ``--once`` processes what has arrived and stops.
``compact`` brings the small files of these tables into few large ones.
The session comes from
spark-submit or, when run directly, a local one.
"""

import argparse
import logging

from pyspark import StorageLevel
from pyspark.sql import functions as F

from tagpulse import schema as S
from tagpulse.operators import activity, trends
from tagpulse.plans.compact_job import compact_streamed_tables
from tagpulse.plans.export import write_single_csv
from tagpulse.plans.ingest_job import ingest_dump, read_ingested
from tagpulse.plans.reports import run_trend_reports
from tagpulse.session import build_session
from tagpulse.sources import dump
from tagpulse.sources.tables import answers_from_posts, questions_from_posts, read_table
from tagpulse.streaming.ingest import read_line_stream, start_dump_ingest
from tagpulse.streaming.stats import current_tag_month_stats, start_tag_month_stats


def _parser():
    parser = argparse.ArgumentParser(prog="tagpulse", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("ingest", "reports", "export", "stream", "compact"):
        p = sub.add_parser(name)
        p.add_argument("--dump")
        p.add_argument("--dump-format", default="text")
        p.add_argument("--tables")
        p.add_argument("--ingested")
        p.add_argument("--out", required=True)
        p.add_argument("--top", type=int, default=trends.DEFAULT_TOP_N)
        p.add_argument("--overwrite", action="store_true")
        p.add_argument("--multi-file", action="store_true",
                       help="write each report as ordered part files instead of one file")
        p.add_argument("--master")
        p.add_argument("--source")
        p.add_argument("--checkpoint")
        p.add_argument("--once", action="store_true")
        p.add_argument("--trigger", default="1 minute")
    return parser


def _stream(spark, args):
    source_format = args.dump_format
    out, checkpoint = args.out.rstrip("/"), args.checkpoint.rstrip("/")
    queries = [
        start_dump_ingest(read_line_stream(spark, args.source, source_format), f"{out}/tables",
                          f"{checkpoint}/ingest", available_now=args.once, processing_time=args.trigger),
        start_tag_month_stats(read_line_stream(spark, args.source, source_format), f"{out}/stats",
                              f"{checkpoint}/stats", available_now=args.once, processing_time=args.trigger),
    ]
    while any(query.isActive for query in queries):
        spark.streams.awaitAnyTermination()
        if failed := next(filter(None, (query.exception() for query in queries)), None):
            for query in queries:
                query.stop()
            raise failed
        spark.streams.resetTerminated()
    if failed := next(filter(None, (query.exception() for query in queries)), None):
        raise failed


def main(argv=None):
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO)
    spark = build_session(master=args.master)
    if args.dump:
        lines = dump.read_dump_lines(spark, args.dump, args.dump_format)
    if args.command == "ingest":
        result = ingest_dump(spark, lines, args.out)
    elif args.command == "reports" and args.dump:
        classified = dump.classify_lines(lines)
        classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
        result = run_trend_reports(spark, dump.questions_of(classified), dump.answers_of(classified),
                                   args.out, args.top, args.overwrite, single_file=not args.multi_file)
    elif args.command == "reports" and args.ingested:
        questions, answers, _ = read_ingested(spark, args.ingested)
        result = run_trend_reports(spark, questions, answers, args.out, args.top, args.overwrite,
                                   single_file=not args.multi_file)
    elif args.command == "reports":
        result = run_trend_reports(spark, questions_from_posts(read_table(spark, args.tables, "question_posts")),
                                   answers_from_posts(read_table(spark, args.tables, "answer_posts")),
                                   args.out, args.top, args.overwrite, single_file=not args.multi_file)
    elif args.command == "stream":
        _stream(spark, args)
        result = current_tag_month_stats(spark, f"{args.out.rstrip('/')}/stats").orderBy(S.TAG, S.MONTH)
    elif args.command == "compact":
        result = compact_streamed_tables(spark, f"{args.out.rstrip('/')}/tables", f"{args.out.rstrip('/')}/stats")
    else:
        questions = questions_from_posts(read_table(spark, args.tables, "question_posts"))
        board = trends.tag_stats(activity.tag_month_stats(questions))
        write_single_csv(board, args.out, [F.desc(S.QUESTION_COUNT), F.asc(S.TAG)], args.overwrite)
        result = None
    if result is not None:
        result.show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
