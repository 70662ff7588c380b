"""Command-line entry point. Run ``python -m strandloom --help``, or pass this file to ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.operators.transfer import DEFAULT_RULES, TransferRules
from strandloom.plans.samples import discover_samples
from strandloom.plans.stages import (
    STAGES,
    InputFiles,
    Outputs,
    Settings,
    run_from_files,
)
from strandloom.session import build_session
from strandloom.sources.text import TEXT_AS_PARTS_KEY


def _discover_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return discover_samples(spark, args.folder, args.sheet).orderBy("sample_id")


def _run_command(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    files = InputFiles(args.manifest, args.gfa, args.gff3, args.sheet)
    settings = Settings(
        args.reference,
        args.source,
        args.targets,
        args.min_mapq,
        args.all_sites,
        transfer=TransferRules(args.min_coverage, args.min_identity),
        numbered_haplotypes=args.numbered_haplotypes,
        outputs=Outputs(
            **dict.fromkeys(args.also, True) | dict.fromkeys(args.skip, False)
        ),
    )
    if args.parts:
        spark.conf.set(TEXT_AS_PARTS_KEY, "true")
    report = run_from_files(spark, files, settings, args.work_dir, args.stages)
    return report.orderBy(
        "status", F.array_position(F.lit(list(STAGES)), F.col("stage")), "subject"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="strandloom", description="Pangenome graph analysis on Spark."
    )
    commands = parser.add_subparsers(required=True)

    discover = commands.add_parser(
        "discover", help="write the sample sheet for a folder of FASTQ files"
    )
    discover.add_argument("folder", help="searched recursively")
    discover.add_argument("sheet", help="the new CSV file")
    discover.set_defaults(job=_discover_command)

    run = commands.add_parser("run", help="run some or all stages in a work folder")
    run.add_argument("work_dir")
    run.add_argument(
        "--reference", required=True, help="the genome that coordinates refer to"
    )
    run.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    graph_group = run.add_mutually_exclusive_group()
    graph_group.add_argument(
        "--manifest", help="build: a genome name and a FASTA path per line"
    )
    graph_group.add_argument("--gfa", help="build: a ready graph to use instead")
    run.add_argument(
        "--numbered-haplotypes",
        action="store_true",
        help="build: read duo.2 as haplotype 2 of duo",
    )
    run.add_argument("--gff3", help="annotate: the gene models")
    run.add_argument(
        "--source",
        help="annotate: the genome of the gene models (default: the reference)",
    )
    run.add_argument(
        "--targets",
        nargs="+",
        default=(),
        help="annotate: the genomes to annotate (default: all)",
    )
    for name, subject in (("coverage", "feature"), ("identity", "copy")):
        default = getattr(DEFAULT_RULES, f"min_{name}")
        desc = f"the least percentage of a {subject} that is shared"
        run.add_argument(
            f"--min-{name}",
            type=int,
            default=default,
            help=f"annotate: {desc} (default: {default})",
        )
    run.add_argument(
        "--sheet",
        help="map: a CSV file with the columns SampleID, R1 and optionally R2",
    )
    run.add_argument(
        "--min-mapq",
        type=int,
        default=0,
        help="map: the least mapping quality that counts as coverage",
    )
    run.add_argument(
        "--all-sites",
        action="store_true",
        help="call: also write reference and missing calls",
    )
    outputs = [output.name for output in fields(Outputs)]
    run.add_argument(
        "--skip", nargs="+", choices=outputs, default=(), help="outputs to switch off"
    )
    run.add_argument(
        "--also", nargs="+", choices=outputs, default=(), help="outputs to switch on"
    )
    run.add_argument(
        "--parts",
        action="store_true",
        help="write large text outputs as folders of numbered parts",
    )
    run.set_defaults(job=_run_command)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and print the first rows of its report, failures first."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("strandloom").setLevel(logging.INFO)
    try:
        args.job(build_session(), args).show(100, truncate=False)
    except (InputError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"strandloom: {error}\n")


if __name__ == "__main__":
    main()
