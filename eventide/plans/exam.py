"""Exam score statistics: typed loading of space-separated score files and a report.

A score line is ``clazz name age sex subject score`` with single spaces. Line 1 of every
file is a header. A line is accepted when splitting it at each single space gives exactly
six fields and clazz, age and score are base-10 integers within 32 bits; other lines are
set aside with their file name and line number instead of failing the load.

The report reproduces a school's 23 standard questions (counts, means, extremes, a
``having`` filter and a three-way join) and adds per-student totals, per class and subject
statistics, top students per class and score quartiles. Counting questions count score
rows, and students are identified by name alone where the report does so.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.parsing import field, split_exact, strict_integer
from eventide.operators.windows import top_n_per_group
from eventide.session import save_intermediate
from eventide.sources.tables import read_table

VIEW_NAME = "class_info"
SCORE_SCHEMA = "clazz INT, name STRING, age INT, sex STRING, subject STRING, score INT"

MALE = "男"  # the sex value for male students
FEMALE = "女"  # the sex value for female students


def _typed(lines: DataFrame) -> DataFrame:
    parts = split_exact(F.col("line"), " ")
    typed = lines.where(F.col("line_no") > 1).select(
        "file_name",
        "line_no",
        "line",
        F.size(parts).alias("_nf"),
        strict_integer(field(parts, 1), "int").alias("clazz"),
        field(parts, 2).alias("name"),
        strict_integer(field(parts, 3), "int").alias("age"),
        field(parts, 4).alias("sex"),
        field(parts, 5).alias("subject"),
        strict_integer(field(parts, 6), "int").alias("score"),
    )
    ok = (F.col("_nf") == 6) & F.col("clazz").isNotNull() & F.col("age").isNotNull() & F.col("score").isNotNull()
    return typed.withColumn("_ok", ok)


def load_scores(lines: DataFrame) -> DataFrame:
    """Typed score rows from (file_name, line_no, line) rows; headers and bad lines dropped."""
    return _typed(lines).where("_ok").select("clazz", "name", "age", "sex", "subject", "score")


def bad_score_lines(lines: DataFrame) -> DataFrame:
    """The non-header lines that cannot be typed, kept for correction."""
    return _typed(lines).where(~F.col("_ok")).select("file_name", "line_no", "line")


def register_scores(scores: DataFrame, view: str = VIEW_NAME) -> DataFrame:
    """Name the typed table so that SQL report queries can use it."""
    scores.createOrReplaceTempView(view)
    return scores


# Parameterised report helpers.

def count_rows(scores: DataFrame, where: Column) -> DataFrame:
    """One row with the number of score rows matching ``where``; 0 on no match."""
    return scores.where(where).agg(F.count(F.lit(1)).alias("n_rows"))


def mean_score(scores: DataFrame, where: Column) -> DataFrame:
    """One row with the mean score of the matching rows; null on no match."""
    return scores.where(where).agg(F.avg("score").alias("avg_score"))


def grouped_stat(scores: DataFrame, where: Column, keys: list[str], stat: str) -> DataFrame:
    """Mean, max or min score per group of the matching rows; no row for an empty group."""
    fn: Callable[[str], Column] = {"avg": F.avg, "max": F.max, "min": F.min}[stat]
    out = {"avg": "avg_score", "max": "max_score", "min": "min_score"}[stat]
    return scores.where(where).groupBy(*keys).agg(fn("score").alias(out))


def count_students_over(scores: DataFrame, clazz: int, sex: str, threshold: int) -> DataFrame:
    """Students (names within a class and sex) whose total score exceeds ``threshold``."""
    totals = (
        scores.where((F.col("clazz") == clazz) & (F.col("sex") == sex))
        .groupBy("clazz", "sex", "name")
        .agg(F.sum("score").alias("total"))
        .where(F.col("total") > threshold)
    )
    return totals.groupBy("clazz", "sex").agg(F.count("name").alias("n_students"))


def strong_students(scores: DataFrame, total_over: int = 150, math_at_least: int = 70, age_at_least: int = 19) -> DataFrame:
    """Mean score per name with a total above ``total_over`` and one maths row meeting the bars.

    The filtered self-join and the aggregated join of the textbook form are one aggregate
    here: every name's rows meet in one group, so a single shuffle answers it.
    """
    strong_math = (F.col("subject") == "math") & (F.col("score") >= math_at_least) & (F.col("age") >= age_at_least)
    per_name = scores.groupBy("name").agg(
        F.sum("score").alias("_total"),
        F.bool_or(strong_math).alias("_math"),
        F.avg("score").alias("avg_score"),
    )
    return per_name.where((F.col("_total") > total_over) & F.col("_math")).select("name", "avg_score")


def student_totals(scores: DataFrame) -> DataFrame:
    """Total, row count and mean score of each (clazz, name)."""
    return scores.groupBy("clazz", "name").agg(
        F.sum("score").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("nRows"),
        F.avg("score").alias("avgScore"),
    )


def class_subject_stats(scores: DataFrame) -> DataFrame:
    return scores.groupBy("clazz", "subject").agg(
        F.count(F.lit(1)).alias("nRows"),
        F.avg("score").alias("avgScore"),
        F.min("score").alias("minScore"),
        F.max("score").alias("maxScore"),
    )


def class_top_students(scores: DataFrame, n: int = 3) -> DataFrame:
    totals = scores.groupBy("clazz", "name").agg(F.sum("score").cast("bigint").alias("total"))
    ranked = top_n_per_group(totals, "clazz", "total", "name", n)
    return ranked.select("clazz", F.col("rk").cast("int").alias("rk"), "name", "total")


def score_quantiles(scores: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles per subject (each an actual score), with exact row counts."""
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    agg = scores.groupBy("subject").agg(F.count(F.lit(1)).alias("nRows"), q.alias("_q"))
    return agg.select(
        "subject", "nRows", *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["p25", "p50", "p75"])]
    )


def all_rows(s: DataFrame) -> DataFrame:
    """Every typed score row."""
    return s.select("clazz", "name", "age", "sex", "subject", "score")

def count_age_under_20(s: DataFrame) -> DataFrame:
    """Score rows of students younger than 20."""
    return count_rows(s, F.col("age") < 20)

def count_age_20(s: DataFrame) -> DataFrame:
    """Score rows of students aged exactly 20."""
    return count_rows(s, F.col("age") == 20)

def count_age_over_20(s: DataFrame) -> DataFrame:
    """Score rows of students older than 20."""
    return count_rows(s, F.col("age") > 20)

def count_male(s: DataFrame) -> DataFrame:
    """Score rows of male students."""
    return count_rows(s, F.col("sex") == MALE)

def count_female(s: DataFrame) -> DataFrame:
    """Score rows of female students."""
    return count_rows(s, F.col("sex") == FEMALE)

def count_class_12(s: DataFrame) -> DataFrame:
    """Score rows of class 12."""
    return count_rows(s, F.col("clazz") == 12)

def count_class_13(s: DataFrame) -> DataFrame:
    """Score rows of class 13."""
    return count_rows(s, F.col("clazz") == 13)

def avg_chinese(s: DataFrame) -> DataFrame:
    """Mean Chinese score."""
    return mean_score(s, F.col("subject") == "chinese")

def avg_math(s: DataFrame) -> DataFrame:
    """Mean maths score."""
    return mean_score(s, F.col("subject") == "math")

def avg_english(s: DataFrame) -> DataFrame:
    """Mean English score."""
    return mean_score(s, F.col("subject") == "english")

def avg_by_name(s: DataFrame) -> DataFrame:
    """Mean score per name."""
    return s.groupBy("name").agg(F.avg("score").alias("avg_score"))

def avg_class_12(s: DataFrame) -> DataFrame:
    """Mean score of class 12."""
    return grouped_stat(s, F.col("clazz") == 12, ["clazz"], "avg")

def avg_class_12_male(s: DataFrame) -> DataFrame:
    """Mean single score of class 12 boys."""
    return grouped_stat(s, (F.col("clazz") == 12) & (F.col("sex") == MALE), ["clazz", "sex"], "avg")

def avg_class_12_female(s: DataFrame) -> DataFrame:
    """Mean single score of class 12 girls."""
    return grouped_stat(s, (F.col("clazz") == 12) & (F.col("sex") == FEMALE), ["clazz", "sex"], "avg")

def avg_class_13(s: DataFrame) -> DataFrame:
    """Mean score of class 13."""
    return grouped_stat(s, F.col("clazz") == 13, ["clazz"], "avg")

def avg_class_13_male(s: DataFrame) -> DataFrame:
    """Mean single score of class 13 boys."""
    return grouped_stat(s, (F.col("clazz") == 13) & (F.col("sex") == MALE), ["clazz", "sex"], "avg")

def avg_class_13_female(s: DataFrame) -> DataFrame:
    """Mean single score of class 13 girls."""
    return grouped_stat(s, (F.col("clazz") == 13) & (F.col("sex") == FEMALE), ["clazz", "sex"], "avg")

def max_chinese(s: DataFrame) -> DataFrame:
    """Highest Chinese score."""
    return grouped_stat(s, F.col("subject") == "chinese", ["subject"], "max")

def min_chinese_class_12(s: DataFrame) -> DataFrame:
    """Lowest Chinese score in class 12."""
    return grouped_stat(s, (F.col("clazz") == 12) & (F.col("subject") == "chinese"), ["clazz", "subject"], "min")

def max_math_class_13(s: DataFrame) -> DataFrame:
    """Highest maths score in class 13."""
    return grouped_stat(s, (F.col("clazz") == 13) & (F.col("subject") == "math"), ["clazz", "subject"], "max")

def count_class_12_girls_over_150(s: DataFrame) -> DataFrame:
    """Class 12 girls with a total above 150."""
    return count_students_over(s, 12, FEMALE, 150)

def avg_strong_students(s: DataFrame) -> DataFrame:
    """Mean score of strong students."""
    return strong_students(s)

REPORT: tuple[Callable[[DataFrame], DataFrame], ...] = (
    all_rows,
    count_age_under_20,
    count_age_20,
    count_age_over_20,
    count_male,
    count_female,
    count_class_12,
    count_class_13,
    avg_chinese,
    avg_math,
    avg_english,
    avg_by_name,
    avg_class_12,
    avg_class_12_male,
    avg_class_12_female,
    avg_class_13,
    avg_class_13_male,
    avg_class_13_female,
    max_chinese,
    min_chinese_class_12,
    max_math_class_13,
    count_class_12_girls_over_150,
    avg_strong_students,
)


def exam_report(scores: DataFrame) -> dict[str, DataFrame]:
    """The 23 report queries over one typed score table, in report order."""
    return {fn.__name__: fn(scores) for fn in REPORT}


def exam_report_table(scores: DataFrame) -> DataFrame:
    """The answers to all questions in one table: ``question, clazz, name, age, sex, subject, answer``.

    The typed scores are kept once and every question reads that copy. A question's answer is
    its last column; columns it does not have are null.
    """
    scores = save_intermediate(scores, "exam-scores")
    keys = {"clazz": "int", "name": "string", "age": "int", "sex": "string", "subject": "string"}
    parts = []
    for number, question in enumerate(REPORT, start=1):
        rows = question(scores)
        own = [F.col(k) if k in rows.columns[:-1] else F.lit(None).cast(kind).alias(k) for k, kind in keys.items()]
        parts.append(rows.select(F.lit(number).alias("question"), *own, F.col(rows.columns[-1]).cast("double").alias("answer")))
    return reduce(DataFrame.union, parts)


def run_report(scores: DataFrame, show: bool = True) -> dict[str, DataFrame]:
    """Load once, name the view, and display every report query in order."""
    scores = register_scores(save_intermediate(scores, "exam-scores"))
    report = exam_report(scores)
    if show:
        for name, df in report.items():
            print(name)
            df.show(truncate=False)
    return report


# Entry points over a folder of raw tables.

def scores_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_scores(read_table(spark, base_dir, "score_lines"))


def append_scores_to_database(scores: DataFrame, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Append the typed score rows to a relational table with the same six columns; the
    rows already there stay. Returns the rows appended."""
    from eventide.sources.jdbc import append_rows

    return append_rows(scores.select(*[f.split()[0] for f in SCORE_SCHEMA.split(", ")]), url, table, properties)


def exam_scores_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return scores_from_tables(spark, base_dir)


def exam_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return exam_report_table(scores_from_tables(spark, base_dir))


def exam_bad_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bad_score_lines(read_table(spark, base_dir, "score_lines"))


def exam_student_totals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return student_totals(scores_from_tables(spark, base_dir))


def exam_class_subject_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return class_subject_stats(scores_from_tables(spark, base_dir))


def exam_class_top_students_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return class_top_students(scores_from_tables(spark, base_dir))


def exam_score_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_quantiles(scores_from_tables(spark, base_dir))


def exam_all_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return all_rows(scores_from_tables(spark, base_dir))


def exam_count_age_under_20_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_age_under_20(scores_from_tables(spark, base_dir))


def exam_count_age_20_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_age_20(scores_from_tables(spark, base_dir))


def exam_count_age_over_20_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_age_over_20(scores_from_tables(spark, base_dir))


def exam_count_male_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_male(scores_from_tables(spark, base_dir))


def exam_count_female_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_female(scores_from_tables(spark, base_dir))


def exam_count_class_12_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_class_12(scores_from_tables(spark, base_dir))


def exam_count_class_13_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_class_13(scores_from_tables(spark, base_dir))


def exam_avg_chinese_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_chinese(scores_from_tables(spark, base_dir))


def exam_avg_math_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_math(scores_from_tables(spark, base_dir))


def exam_avg_english_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_english(scores_from_tables(spark, base_dir))


def exam_avg_by_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_by_name(scores_from_tables(spark, base_dir))


def exam_avg_class_12_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_class_12(scores_from_tables(spark, base_dir))


def exam_avg_class_12_male_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_class_12_male(scores_from_tables(spark, base_dir))


def exam_avg_class_12_female_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_class_12_female(scores_from_tables(spark, base_dir))


def exam_avg_class_13_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_class_13(scores_from_tables(spark, base_dir))


def exam_avg_class_13_male_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_class_13_male(scores_from_tables(spark, base_dir))


def exam_avg_class_13_female_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_class_13_female(scores_from_tables(spark, base_dir))


def exam_max_chinese_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return max_chinese(scores_from_tables(spark, base_dir))


def exam_min_chinese_class_12_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return min_chinese_class_12(scores_from_tables(spark, base_dir))


def exam_max_math_class_13_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return max_math_class_13(scores_from_tables(spark, base_dir))


def exam_count_class_12_girls_over_150_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return count_class_12_girls_over_150(scores_from_tables(spark, base_dir))


def exam_avg_strong_students_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return avg_strong_students(scores_from_tables(spark, base_dir))


# Reference SQL (DuckDB) over the raw score_lines table.

SCORE_ROWS_SQL = """
WITH p AS (SELECT file_name, line_no, line, string_split(line, ' ') AS f FROM score_lines WHERE line_no > 1),
t AS (
  SELECT *, len(f) = 6
     AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
     AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
     AND regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL AS ok
  FROM p)
SELECT CAST(f[1] AS INTEGER) AS clazz, f[2] AS name, CAST(f[3] AS INTEGER) AS age, f[4] AS sex, f[5] AS subject,
       CAST(f[6] AS INTEGER) AS score
FROM t WHERE ok
"""

BAD_SCORE_LINES_SQL = """
WITH p AS (SELECT file_name, line_no, line, string_split(line, ' ') AS f FROM score_lines WHERE line_no > 1)
SELECT file_name, line_no, line FROM p
WHERE NOT (len(f) = 6
     AND coalesce(regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL, false)
     AND coalesce(regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL, false)
     AND coalesce(regexp_full_match(f[6], '-?[0-9]+') AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL, false))
"""


def _over_scores(body: str) -> str:
    return f"WITH class_info AS ({SCORE_ROWS_SQL})\n{body}"


REPORT_SQL: dict[str, str] = {
    "all_rows": _over_scores("SELECT * FROM class_info"),
    "count_age_under_20": _over_scores("SELECT count(*)::BIGINT AS n_rows FROM class_info WHERE age < 20"),
    "count_age_20": _over_scores("SELECT count(*)::BIGINT AS n_rows FROM class_info WHERE age = 20"),
    "count_age_over_20": _over_scores("SELECT count(*)::BIGINT AS n_rows FROM class_info WHERE age > 20"),
    "count_male": _over_scores("SELECT count(*)::BIGINT AS n_rows FROM class_info WHERE sex = '男'"),
    "count_female": _over_scores("SELECT count(*)::BIGINT AS n_rows FROM class_info WHERE sex = '女'"),
    "count_class_12": _over_scores("SELECT count(*)::BIGINT AS n_rows FROM class_info WHERE clazz = 12"),
    "count_class_13": _over_scores("SELECT count(*)::BIGINT AS n_rows FROM class_info WHERE clazz = 13"),
    "avg_chinese": _over_scores("SELECT avg(score) AS avg_score FROM class_info WHERE subject = 'chinese'"),
    "avg_math": _over_scores("SELECT avg(score) AS avg_score FROM class_info WHERE subject = 'math'"),
    "avg_english": _over_scores("SELECT avg(score) AS avg_score FROM class_info WHERE subject = 'english'"),
    "avg_by_name": _over_scores("SELECT name, avg(score) AS avg_score FROM class_info GROUP BY name"),
    "avg_class_12": _over_scores("SELECT clazz, avg(score) AS avg_score FROM class_info WHERE clazz = 12 GROUP BY clazz"),
    "avg_class_12_male": _over_scores(
        "SELECT clazz, sex, avg(score) AS avg_score FROM class_info WHERE clazz = 12 AND sex = '男' GROUP BY clazz, sex"
    ),
    "avg_class_12_female": _over_scores(
        "SELECT clazz, sex, avg(score) AS avg_score FROM class_info WHERE clazz = 12 AND sex = '女' GROUP BY clazz, sex"
    ),
    "avg_class_13": _over_scores("SELECT clazz, avg(score) AS avg_score FROM class_info WHERE clazz = 13 GROUP BY clazz"),
    "avg_class_13_male": _over_scores(
        "SELECT clazz, sex, avg(score) AS avg_score FROM class_info WHERE clazz = 13 AND sex = '男' GROUP BY clazz, sex"
    ),
    "avg_class_13_female": _over_scores(
        "SELECT clazz, sex, avg(score) AS avg_score FROM class_info WHERE clazz = 13 AND sex = '女' GROUP BY clazz, sex"
    ),
    "max_chinese": _over_scores(
        "SELECT subject, max(score) AS max_score FROM class_info WHERE subject = 'chinese' GROUP BY subject"
    ),
    "min_chinese_class_12": _over_scores(
        "SELECT clazz, subject, min(score) AS min_score FROM class_info WHERE clazz = 12 AND subject = 'chinese' "
        "GROUP BY clazz, subject"
    ),
    "max_math_class_13": _over_scores(
        "SELECT clazz, subject, max(score) AS max_score FROM class_info WHERE clazz = 13 AND subject = 'math' "
        "GROUP BY clazz, subject"
    ),
    "count_class_12_girls_over_150": _over_scores(
        "SELECT clazz, sex, count(name)::BIGINT AS n_students FROM ("
        " SELECT clazz, sex, name FROM class_info WHERE clazz = 12 AND sex = '女'"
        " GROUP BY clazz, sex, name HAVING sum(score) > 150) GROUP BY clazz, sex"
    ),
    "avg_strong_students": _over_scores(
        "SELECT a.name, avg(a.score) AS avg_score FROM class_info a"
        " WHERE EXISTS (SELECT 1 FROM class_info m WHERE m.name = a.name AND m.subject = 'math'"
        "               AND m.score >= 70 AND m.age >= 19)"
        "   AND a.name IN (SELECT name FROM class_info GROUP BY name HAVING sum(score) > 150)"
        " GROUP BY a.name"
    ),
}

STUDENT_TOTALS_SQL = _over_scores(
    "SELECT clazz, name, sum(score)::BIGINT AS total, count(*)::BIGINT AS nRows, avg(score) AS avgScore"
    " FROM class_info GROUP BY clazz, name"
)

CLASS_SUBJECT_STATS_SQL = _over_scores(
    "SELECT clazz, subject, count(*)::BIGINT AS nRows, avg(score) AS avgScore, min(score) AS minScore,"
    " max(score) AS maxScore FROM class_info GROUP BY clazz, subject"
)

CLASS_TOP_STUDENTS_SQL = _over_scores(
    "SELECT clazz, rk::INTEGER AS rk, name, total FROM ("
    " SELECT clazz, name, total, row_number() OVER (PARTITION BY clazz ORDER BY total DESC, name) AS rk FROM ("
    "  SELECT clazz, name, sum(score)::BIGINT AS total FROM class_info GROUP BY clazz, name)) WHERE rk <= 3"
)
