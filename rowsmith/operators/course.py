"""Course analytics: catalog, obligations, exam totals, homework profiles and
class rankings, all as joins and aggregates over typed course tables."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.scalar import linear_score
from rowsmith.operators.ranking import choose_method, ordinal_position
from rowsmith.session import stored

PROGRAMMING = "PROBLEM_TYPE_PROGRAMMING"
SINGLE_CHOICE = "PROBLEM_TYPE_SINGLE_CHOICE"

#: Exam names containing one of these texts are mock exams. The first is a
#: misspelling kept on purpose: exams named "simulation" are real exams.
MOCK_EXAM_MARKERS = ("simualtion", "模拟")

#: Grade weights per exercise type; any other type weighs 10000 so that
#: unexpected types stand out in the totals.
TYPE_WEIGHTS = {PROGRAMMING: Decimal("0.1"), SINGLE_CHOICE: Decimal("0.01")}
OTHER_TYPE_WEIGHT = Decimal("10000")

#: The first seven of the published linear model weights, one per rank slot.
DEFAULT_WEIGHTS = (16.032989, 26.104059, -7.077603, 4.129807, 17.625877, 9.693184, -0.755491)

#: A staff test account present on every roster, left out of published rankings.
EXCLUDED_STUDENTS = ("2494",)

TOTAL_TYPE = "decimal(38,2)"


def assignment_catalog(assignments: DataFrame, exercises: DataFrame) -> DataFrame:
    """Assignments with their deadlines and the type of their exercise; an
    assignment whose exercise has no file is absent."""
    return assignments.join(exercises, "exercise_id").select(
        "assignment_id", "exercise_id", "exercise_type", "start_time", "hard_due", "soft_due"
    )


def is_mock_exam(name_col: str = "exam_name", markers: Sequence[str] = MOCK_EXAM_MARKERS):
    cond = F.lit(False)
    for m in markers:
        cond = cond | F.col(name_col).contains(m)
    return cond


def real_exam_items(exams: DataFrame, markers: Sequence[str] = MOCK_EXAM_MARKERS) -> DataFrame:
    """Assignment lines of real (non-mock) exams with their 0-based position.
    Columns: exam_id, exam_name, position, assignment_id."""
    return (
        exams.where(~is_mock_exam("exam_name", markers))
        .select("exam_id", "exam_name", F.posexplode("assignment_ids").alias("position", "assignment_id"))
        .select("exam_id", "exam_name", F.col("position").cast("int"), "assignment_id")
    )


def roster_lines(classes: DataFrame) -> DataFrame:
    """One row per roster line: class_id, roster_position, student_id."""
    return classes.select(
        "class_id", F.posexplode("student_ids").alias("roster_position", "student_id")
    ).select("class_id", F.col("roster_position").cast("int"), "student_id")


def exam_obligations(classes: DataFrame, exam_items: DataFrame) -> DataFrame:
    """Every (roster line, real-exam assignment line) of each class, with repeats
    multiplied. Columns: class_id, student_id, exam_id, assignment_id."""
    class_exams = classes.select("class_id", F.explode("exam_ids").alias("exam_id"))
    items = class_exams.join(exam_items.select("exam_id", "assignment_id"), "exam_id")
    return roster_lines(classes).join(items, "class_id").select(
        "class_id", "student_id", "exam_id", "assignment_id"
    )


def homework_obligations(classes: DataFrame, homework: DataFrame) -> DataFrame:
    """Every (roster line, homework line) of each class whose homework file
    exists, with the list length. Columns: class_id, student_id, assignment_id,
    n_assignments."""
    items = classes.select("class_id", "homework_id").join(
        homework.select(
            "homework_id", F.explode("assignment_ids").alias("assignment_id"), "n_assignments"
        ),
        "homework_id",
    )
    return roster_lines(classes).join(items, "class_id").select(
        "class_id", "student_id", "assignment_id", "n_assignments"
    )


def type_weight(type_col: str = "exercise_type"):
    """Exact decimal weight of a grade by exercise type."""
    expr = None
    for t, w in TYPE_WEIGHTS.items():
        lit = F.lit(w).cast("decimal(10,4)")
        expr = F.when(F.col(type_col) == t, lit) if expr is None else expr.when(F.col(type_col) == t, lit)
    return expr.otherwise(F.lit(OTHER_TYPE_WEIGHT).cast("decimal(10,4)"))


def weighted_exam_grades(
    obligations: DataFrame, best: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Obligation rows matched to best grades and to the catalog, each weighted
    exactly by its exercise type; unmatched rows are dropped, repeats kept.
    Columns: class_id, student_id, exam_id, assignment_id, exercise_type,
    best_grade, weighted."""
    return (
        obligations.join(best, ["student_id", "assignment_id"])
        .join(catalog.select("assignment_id", "exercise_type"), "assignment_id")
        .select(
            "class_id",
            "student_id",
            "exam_id",
            "assignment_id",
            "exercise_type",
            "best_grade",
            (F.col("best_grade").cast("decimal(10,0)") * type_weight()).cast(TOTAL_TYPE).alias("weighted"),
        )
    )


def exam_totals(weighted: DataFrame) -> DataFrame:
    """Exact sum of weighted grades per (student_id, class_id)."""
    return weighted.groupBy("student_id", "class_id").agg(
        F.sum("weighted").cast(TOTAL_TYPE).alias("total")
    )


def global_position(totals: DataFrame) -> DataFrame:
    """0-based place of each (student, class) over all classes together by total
    descending, ties by student_id then class_id. Computed with a range sort, so
    no single task holds every row. The totals are stored first, so that sizing and
    numbering them does not compute them again. Columns: position, student_id,
    class_id, total."""
    ranked = ordinal_position(
        stored(totals, "exam-totals"), [], [F.desc("total"), F.asc("student_id"), F.asc("class_id")], "position"
    )
    return ranked.select("position", "student_id", "class_id", "total")


def homework_profiles(obligations: DataFrame, ranks: DataFrame, width: int = 7) -> DataFrame:
    """Mean rank vector per (student_id, class_id) over the class's homework list.

    Each slot is the sum of the matched rank vectors divided by the list length,
    not by the rows found, so missing work counts as zero. Pairs with no match
    are absent. One aggregate per slot keeps the work in partial aggregates.
    """
    matched = obligations.join(ranks, ["student_id", "assignment_id"])
    sums = [F.sum(F.get("ranks", k)).alias(f"_s{k}") for k in range(width)]
    agg = matched.groupBy("student_id", "class_id").agg(F.max("n_assignments").alias("_n"), *sums)
    return agg.select(
        "student_id",
        "class_id",
        F.array(*[(F.col(f"_s{k}") / F.col("_n")) for k in range(width)]).alias("features"),
    )


def linear_scores(profiles: DataFrame, weights: Sequence[float] = DEFAULT_WEIGHTS) -> DataFrame:
    """Dot product of each profile with ``weights``; a length mismatch raises."""
    return profiles.select("student_id", "class_id", linear_score(F.col("features"), weights).alias("score"))


def complete_roster(scores: DataFrame, classes: DataFrame, fill: float = 0.0) -> DataFrame:
    """Scored rows of each class with a class file and at least one score, plus
    one row per roster line whose student has no score there (score ``fill``,
    ``is_filled`` true, ``roster_position`` its 0-based place). Scored students
    off the roster stay. Columns: class_id, student_id, score, is_filled,
    roster_position.

    The scores are stored first, as they are read three times. Rows meet by student or
    by class id alone, so no class has to fit in one task.
    """
    scores = stored(scores.select("class_id", "student_id", F.col("score").cast("double").alias("score")), "class-scores")
    scored = scores.join(classes.select("class_id").distinct(), "class_id", "left_semi").select(
        "*", F.lit(False).alias("is_filled"), F.lit(None).cast("int").alias("roster_position")
    )
    unscored = roster_lines(classes).join(scores.select("class_id").distinct(), "class_id", "left_semi").join(
        scores.select("class_id", "student_id"), ["class_id", "student_id"], "left_anti"
    )
    return scored.unionByName(unscored.select(
        "class_id", "student_id", F.lit(float(fill)).alias("score"), F.lit(True).alias("is_filled"), "roster_position"
    ))


def rank_within_class(
    completed: DataFrame, excluded: Sequence[str] = EXCLUDED_STUDENTS, places: int = 9, method: str = "auto"
) -> DataFrame:
    """Drop excluded ids and order each class by score (rounded to ``places``)
    descending, scored rows before filled ones, filled rows by roster position,
    then student_id. A class too large for one task is sorted by many.
    Columns: class_id, position, student_id, score, is_filled."""
    kept = completed.where(~F.col("student_id").isin(*excluded)) if excluded else completed
    order = [
        F.desc(F.round("score", places)), F.asc("is_filled"), F.asc_nulls_first("roster_position"), F.asc("student_id"),
    ]
    return ordinal_position(kept, ["class_id"], order, "position", method).select(
        "class_id", F.col("position").cast("int"), "student_id", "score", "is_filled"
    )


def ranking_accuracy(predicted: DataFrame, actual: DataFrame) -> DataFrame:
    """Spearman's rank correlation per class between a predicted ranking and the
    actual one, both (class_id, student_id, position), over the students in both:
    1 if the orders agree, -1 if reversed, NULL for one student. A student
    predicted more than once counts at the first place.
    Columns: class_id, n_students, rank_correlation."""
    key = ["class_id", "student_id"]
    both = predicted.groupBy(*key).agg(F.min("position").alias("_predicted")).join(
        actual.select(*key, F.col("position").alias("_actual")), key
    )
    place = lambda col: F.row_number().over(Window.partitionBy("class_id").orderBy(col))
    gaps = both.select("class_id", (place("_predicted") - place("_actual")).cast("double").alias("_gap"))
    n = F.col("n_students")
    return gaps.groupBy("class_id").agg(F.count(F.lit(1)).alias("n_students"), F.sum(F.col("_gap") * F.col("_gap")).alias("_sum")).select(
        "class_id", "n_students", F.when(n > 1, 1 - 6 * F.col("_sum") / (n.cast("double") * (n * n - 1))).alias("rank_correlation")
    )


def homework_progress(
    classes: DataFrame, homework: DataFrame, assignments: DataFrame, attempts: DataFrame, pass_grade: int = 90
) -> DataFrame:
    """Homework that each rostered student was given, attempted, passed, and passed
    by the hard deadline, over the distinct assignments of the class's list.
    Students without attempts stay, with zeros; an assignment without a file has no
    deadline to meet. Columns: class_id, student_id, n_assigned, n_attempted,
    n_passed, n_in_time."""
    lists = classes.join(homework, "homework_id").select(
        "class_id", F.explode_outer(F.array_distinct("assignment_ids")).alias("assignment_id")
    )
    done = attempts.groupBy("student_id", "assignment_id").agg(
        F.count(F.lit(1)).alias("_attempts"),
        F.min(F.when(F.col("grade") >= pass_grade, F.col("submit_time"))).alias("_passed_at"),
    )
    return (
        roster_lines(classes).select("class_id", "student_id").distinct()
        .join(lists, "class_id")
        .join(done, ["student_id", "assignment_id"], "left")
        .join(assignments.select("assignment_id", "hard_due"), "assignment_id", "left")
        .groupBy("class_id", "student_id")
        .agg(
            F.count("assignment_id").alias("n_assigned"), F.count("_attempts").alias("n_attempted"),
            F.count("_passed_at").alias("n_passed"), F.count_if(F.col("_passed_at") <= F.col("hard_due")).alias("n_in_time"),
        )
    )


def join_features_labels(profiles: DataFrame, ranking: DataFrame) -> DataFrame:
    """Pairs present in both the profiles and the exam ranking.
    Columns: student_id, class_id, features, position, total."""
    return profiles.join(ranking, ["student_id", "class_id"]).select(
        "student_id", "class_id", "features", "position", "total"
    )


def course_reference_check(
    classes: DataFrame,
    homework: DataFrame,
    exams: DataFrame,
    assignments: DataFrame,
    exercises: DataFrame,
) -> DataFrame:
    """References to homework, exams, assignments or exercises with no file.
    Ids match exactly as written. Columns: source_kind, source_id, ref_kind, ref_id."""
    refs = (
        classes.select(F.lit("class").alias("source_kind"), F.col("class_id").alias("source_id"),
                       F.lit("homework").alias("ref_kind"), F.col("homework_id").alias("ref_id"))
        .unionByName(classes.select(F.lit("class"), "class_id", F.lit("exam"),
                                    F.explode("exam_ids")).toDF("source_kind", "source_id", "ref_kind", "ref_id"))
        .unionByName(homework.select(F.lit("homework"), "homework_id", F.lit("assignment"),
                                     F.explode("assignment_ids")).toDF("source_kind", "source_id", "ref_kind", "ref_id"))
        .unionByName(exams.select(F.lit("exam"), "exam_id", F.lit("assignment"),
                                  F.explode("assignment_ids")).toDF("source_kind", "source_id", "ref_kind", "ref_id"))
        .unionByName(assignments.select(F.lit("assignment"), "assignment_id", F.lit("exercise"),
                                        "exercise_id").toDF("source_kind", "source_id", "ref_kind", "ref_id"))
    )
    present = (
        homework.select(F.lit("homework").alias("ref_kind"), F.col("homework_id").alias("ref_id"))
        .unionByName(exams.select(F.lit("exam"), "exam_id").toDF("ref_kind", "ref_id"))
        .unionByName(assignments.select(F.lit("assignment"), "assignment_id").toDF("ref_kind", "ref_id"))
        .unionByName(exercises.select(F.lit("exercise"), "exercise_id").toDF("ref_kind", "ref_id"))
    )
    return refs.join(present, ["ref_kind", "ref_id"], "left_anti").select(
        "source_kind", "source_id", "ref_kind", "ref_id"
    ).distinct()


def rank_orders() -> list[list]:
    """The seven orders of the rank slots, best first, each ending with
    ``student_id`` so that ties never depend on arrival order."""
    elapsed = F.unix_micros("success_time") - F.unix_micros("first_time")
    tie = F.asc("student_id")
    return [
        [F.desc("best_grade"), F.asc("success_time"), F.asc("n_attempts"), tie],
        [F.desc("first_grade"), tie],
        [F.desc("mean_grade"), tie],
        [F.asc("n_attempts"), tie],
        [F.asc("first_time"), tie],
        [elapsed.asc(), tie],
        [F.desc("second_grade"), tie],
    ]


def rank_features(features: DataFrame, method: str = "auto") -> DataFrame:
    """Seven normalised ranks per (student_id, assignment_id) within each
    assignment: ``1 - i/n`` for 0-based place ``i`` among the ``n`` students of
    the assignment. Columns: student_id, assignment_id, ranks (slot order).

    ``method="window"`` sorts each assignment in one task (one shuffle, seven
    sorts). ``method="range"`` runs each slot as a balanced range sort, so a
    popular assignment is spread over many tasks; the seven positions are then
    gathered per pair with one aggregate. ``method="auto"`` picks ``window``
    when the largest assignment fits one task. The features are stored first:
    every slot reads them.
    """
    base = stored(features.select(
        "student_id", "assignment_id", "best_grade", "n_attempts", "first_time",
        "success_time", "first_grade", "mean_grade", "second_grade",
    ), "attempt-features")
    keys = ["student_id", "assignment_id"]
    orders = rank_orders()
    if method == "auto":
        method = choose_method(base, ["assignment_id"])
    n = F.count(F.lit(1)).over(Window.partitionBy("assignment_id"))
    if method == "window":
        cols = [
            (F.row_number().over(Window.partitionBy("assignment_id").orderBy(*o)) - 1).alias(f"_p{k}")
            for k, o in enumerate(orders)
        ]
        ranked = base.select(*keys, n.alias("_n"), *cols)
        return ranked.select(
            *keys,
            F.array(*[F.lit(1.0) - F.col(f"_p{k}") / F.col("_n") for k in range(7)]).alias("ranks"),
        )
    long = None
    for k, order in enumerate(orders):
        pos = ordinal_position(base, ["assignment_id"], order, "_pos", method).select(
            *keys, F.lit(k).alias("_slot"), "_pos"
        )
        long = pos if long is None else long.unionByName(pos)
    sizes = base.groupBy("assignment_id").agg(F.count(F.lit(1)).alias("_n"))
    wide = long.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_slot") == k, F.col("_pos"))).alias(f"_p{k}") for k in range(7)]
    )
    return wide.join(sizes, "assignment_id").select(
        *keys,
        F.array(*[F.lit(1.0) - F.col(f"_p{k}") / F.col("_n") for k in range(7)]).alias("ranks"),
    )


def programming_assignments(catalog: DataFrame, exercise_type: str = PROGRAMMING) -> DataFrame:
    """Catalog rows whose exercise type is exactly ``exercise_type``."""
    return catalog.where(F.col("exercise_type") == exercise_type).select("assignment_id")
