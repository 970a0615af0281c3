"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from tests.helpers import assert_same_rows, make_df, make_posting, collect_tuples
from vacantia.catalog import discover_batch_queries
from vacantia.operators.joins import join_summary
from vacantia.plans import reports, skills
from vacantia.sources import scratch
from vacantia.sources.tables import read_postings

QUERIES = discover_batch_queries()
RAW_SALARY_COLUMNS = {"salary_range_from", "salary_range_to", "salary_frequency"}


@pytest.fixture
def final_plan(setting, capsys):
    """Provide a function that runs a query and returns its final physical plan, including subqueries."""
    setting("spark.sql.maxMetadataStringLength", "2000")
    setting("spark.sql.debug.maxToStringFields", "200")

    def get_final_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        plan_lines, initial_plan_depth = [], None
        for line in capsys.readouterr().out.splitlines():
            depth = len(line) - len(line.lstrip(" "))
            if initial_plan_depth is not None and (
                depth > initial_plan_depth or initial_plan_depth == 0
            ):
                continue
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
        return "\n".join(plan_lines)

    return get_final_plan


@pytest.mark.parametrize(
    "name, columns",
    [
        ("top_categories", {"job_category"}),
        ("salary_of_top_categories", {"job_category", *RAW_SALARY_COLUMNS}),
        ("salary_by_degree", {"minimum_qual_requirements", *RAW_SALARY_COLUMNS}),
        ("top_posting_per_agency", {"agency", "business_title", *RAW_SALARY_COLUMNS}),
        ("recent_salary_by_agency", {"agency", "posting_date", *RAW_SALARY_COLUMNS}),
        ("top_paid_skills", {"preferred_skills", *RAW_SALARY_COLUMNS}),
        ("salary_percentiles", {"job_category", *RAW_SALARY_COLUMNS}),
        (
            "degree_salary_correlation",
            {"job_category", "minimum_qual_requirements", *RAW_SALARY_COLUMNS},
        ),
    ],
)
def test_plan_has_single_column_pruned_scan_and_no_python_udfs(
    spark, data_dir, final_plan, name, columns
):
    plan = final_plan(QUERIES[name](spark, data_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert {field.split(":")[0] for field in read_schema.split(",")} == columns
    assert "Python" not in plan


@pytest.mark.parametrize(
    "report, scans",
    [
        (reports.agency_leaderboards, 1),
        (reports.report_series, 2),
        (skills.skill_demand_shift, 2),
    ],
)
def test_reports_reuse_postings_scans(spark, awkward_dir, report, scans):
    postings = read_postings(spark, awkward_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    instrumented_df = postings.mapInArrow(count_rows, postings.schema)
    report(
        instrumented_df
        if report is skills.skill_demand_shift
        else reports.prepare_kpi_input(instrumented_df)
    ).collect()
    assert rows_read.value == scans * postings.count()


def test_salary_filter_does_not_reparse_salary(spark, data_dir, final_plan):
    plan = final_plan(QUERIES["valid_salary_filter"](spark, data_dir))
    assert plan.count("regexp_extract(") == 2


def test_join_summary_uses_skew_join_for_hot_key(spark, setting, final_plan):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting("spark.sql.shuffle.partitions", "32")
    skewed_df = spark.range(90_000, numPartitions=6).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )
    summary_df = skewed_df.groupBy("key").agg(F.max("id").alias("last"))
    result_df = join_summary(skewed_df, summary_df, "key").agg(
        count_if(col("id") < col("last"))
    )
    assert "skew=true" in final_plan(result_df)
    assert collect_tuples(result_df) == [(29_999,)]


def test_similar_jobs_uses_skew_joins_for_identical_skill_sets(
    spark, setting, final_plan
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    setting("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    template_df = make_df(
        spark, "postings", [make_posting(9, preferred_skills="java,perl,ruby,rust")]
    )
    jobs = template_df.withColumn(
        "job_id", expr("explode(sequence(1, 30000))")
    ).withColumns(
        {"agency": expr("string(job_id % 50)"), "job_id": expr("string(job_id)")}
    )
    result_df = skills.find_similar_jobs_by_skills(jobs).agg(count("match_salary"))
    plan = final_plan(result_df)
    joins = re.findall(r"SortMergeJoin(\(skew=true\))? \[(content|match_job_id)", plan)
    assert sorted(joins) == [
        ("(skew=true)", "content"),
        ("(skew=true)", "match_job_id"),
    ]
    assert collect_tuples(result_df) == [(30_000,)]


@pytest.mark.parametrize(
    "name", ["repost_families", "skill_centrality", "salary_by_category"]
)
def test_results_are_recoverable_after_executor_loss(spark, awkward_dir, name):
    result_df = QUERIES[name](spark, awkward_dir)
    expected = collect_tuples(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in list(spark._jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    assert expected
    assert_same_rows(collect_tuples(result_df), expected)


def test_intermediate_results_are_staged_in_configured_scratch_dir(spark):
    (staged_file,) = scratch.stage(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get(scratch.SETTING) in staged_file


def test_cluster_requires_shared_scratch_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(scratch, "SETTING", "spark.checkpoint.unset")
    with pytest.raises(RuntimeError, match="every executor can reach"):
        scratch.new_scratch_path(spark, "anything")
