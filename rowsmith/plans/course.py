"""Course analytics chain: submission ranks -> homework profiles -> exam ranking
-> training table -> predicted class ranking."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators import attempts as A
from rowsmith.operators import course as C
from rowsmith.plans import inputs
from rowsmith.plans.sql_common import COURSE_CTE, FEATURES_CTE, SUBMISSIONS_CTE, with_ctes
from rowsmith.sources.lines import submission_log_rejects


@dataclass
class CourseTables:
    """Typed course inputs of one term."""

    submissions: DataFrame
    classes: DataFrame
    homework: DataFrame
    exams: DataFrame
    assignments: DataFrame
    exercises: DataFrame

    @classmethod
    def from_root(cls, spark: SparkSession, root: str) -> "CourseTables":
        return cls(
            inputs.submissions(spark, root),
            inputs.classes(spark, root),
            inputs.homework(spark, root),
            inputs.exams(spark, root),
            inputs.assignments(spark, root),
            inputs.exercises(spark, root),
        )

    def catalog(self) -> DataFrame:
        return C.assignment_catalog(self.assignments, self.exercises)


def submission_ranks(submissions: DataFrame, catalog: DataFrame, method: str = "auto") -> DataFrame:
    """Seven normalised ranks per (student, programming assignment), after
    dropping pairs whose first grade is 0 or 100. The type filter runs before
    the ranking so that only programming work is sorted."""
    features = A.drop_suspect_first_attempts(A.attempt_features(submissions))
    programming = C.programming_assignments(catalog)
    kept = features.join(programming, "assignment_id", "left_semi")
    return C.rank_features(kept, method)


def homework_profiles(classes: DataFrame, homework: DataFrame, ranks: DataFrame) -> DataFrame:
    return C.homework_profiles(C.homework_obligations(classes, homework), ranks)


def weighted_exam_grades(t: CourseTables, best: DataFrame | None = None) -> DataFrame:
    """Weighted grades of exam work; ``best`` (student_id, assignment_id, best_grade)
    takes the place of the best grades in the submission log."""
    obligations = C.exam_obligations(t.classes, C.real_exam_items(t.exams))
    return C.weighted_exam_grades(obligations, A.best_grades(t.submissions) if best is None else best, t.catalog())


def exam_ranking(t: CourseTables, best: DataFrame | None = None) -> DataFrame:
    return C.global_position(C.exam_totals(weighted_exam_grades(t, best)))


def training_table(profiles: DataFrame, ranking: DataFrame) -> DataFrame:
    return C.join_features_labels(profiles, ranking)


def predicted_class_ranking(
    profiles: DataFrame,
    classes: DataFrame,
    weights: Sequence[float] = C.DEFAULT_WEIGHTS,
    excluded: Sequence[str] = C.EXCLUDED_STUDENTS,
) -> DataFrame:
    completed = C.complete_roster(C.linear_scores(profiles, weights), classes)
    return C.rank_within_class(completed, excluded)


def _profiles(t: CourseTables) -> DataFrame:
    return homework_profiles(t.classes, t.homework, submission_ranks(t.submissions, t.catalog()))


# ------------------------------------------------------------ table jobs

def read_classes_job(spark, root):
    return inputs.classes(spark, root)


def class_rosters_job(spark, root):
    from rowsmith.sources.entities import class_rosters

    return class_rosters(inputs.classes(spark, root))


def read_exams_job(spark, root):
    return inputs.exams(spark, root)


def read_homework_job(spark, root):
    return inputs.homework(spark, root)


def read_assignments_job(spark, root):
    return inputs.assignments(spark, root)


def read_exercises_job(spark, root):
    return inputs.exercises(spark, root)


def read_submission_log_job(spark, root):
    return inputs.submissions(spark, root)


def submission_log_rejects_job(spark, root):
    return submission_log_rejects(inputs.submission_lines(spark, root)).select(
        "line_no", "path", "line", "reason"
    )


def read_submission_files_job(spark, root):
    return inputs.submission_files(spark, root)


def assignment_catalog_job(spark, root):
    return CourseTables.from_root(spark, root).catalog()


def course_reference_check_job(spark, root):
    t = CourseTables.from_root(spark, root)
    return C.course_reference_check(t.classes, t.homework, t.exams, t.assignments, t.exercises)


def real_exam_items_job(spark, root):
    return C.real_exam_items(inputs.exams(spark, root))


def sequence_attempts_job(spark, root):
    return A.sequence_attempts(inputs.submissions(spark, root)).select(
        "line_no", "student_id", "assignment_id", "grade", "attempt_no", "best_grade", "until_success"
    )


def attempt_features_job(spark, root):
    return A.attempt_features(inputs.submissions(spark, root)).drop("attempts")


def suspect_first_attempts_job(spark, root):
    return A.suspect_first_attempts(A.attempt_features(inputs.submissions(spark, root)))


def best_grades_job(spark, root):
    return A.best_grades(inputs.submissions(spark, root))


def exam_obligations_job(spark, root):
    return C.exam_obligations(inputs.classes(spark, root), C.real_exam_items(inputs.exams(spark, root)))


def homework_obligations_job(spark, root):
    return C.homework_obligations(inputs.classes(spark, root), inputs.homework(spark, root))


def weighted_exam_grades_job(spark, root):
    return weighted_exam_grades(CourseTables.from_root(spark, root))


def exam_totals_job(spark, root):
    return C.exam_totals(weighted_exam_grades(CourseTables.from_root(spark, root)))


def submission_ranks_job(spark, root):
    t = CourseTables.from_root(spark, root)
    return submission_ranks(t.submissions, t.catalog())


def homework_profiles_job(spark, root):
    return _profiles(CourseTables.from_root(spark, root))


def exam_ranking_job(spark, root):
    return exam_ranking(CourseTables.from_root(spark, root))


def training_table_job(spark, root):
    t = CourseTables.from_root(spark, root)
    return training_table(_profiles(t), exam_ranking(t))


def linear_scores_job(spark, root):
    return C.linear_scores(_profiles(CourseTables.from_root(spark, root)))


def complete_roster_job(spark, root):
    t = CourseTables.from_root(spark, root)
    return C.complete_roster(C.linear_scores(_profiles(t)), t.classes)


def predicted_class_ranking_job(spark, root):
    t = CourseTables.from_root(spark, root)
    return predicted_class_ranking(_profiles(t), t.classes)


def predicted_ranking_accuracy_job(spark, root):
    t = CourseTables.from_root(spark, root)
    return C.ranking_accuracy(predicted_class_ranking(_profiles(t), t.classes), exam_ranking(t))


def homework_progress_job(spark, root):
    t = CourseTables.from_root(spark, root)
    return C.homework_progress(t.classes, t.homework, t.assignments, t.submissions)


# ------------------------------------------------- reference SQL (DuckDB)

def _course(*ctes: str) -> str:
    return with_ctes(SUBMISSIONS_CTE, COURSE_CTE, *ctes)


READ_SUBMISSION_LOG_SQL = with_ctes(SUBMISSIONS_CTE) + "SELECT * FROM attempts"

SUBMISSION_LOG_REJECTS_SQL = with_ctes(SUBMISSIONS_CTE) + (
    "SELECT line_no, path, line, reason FROM submission_checked WHERE reason IS NOT NULL"
)

READ_CLASSES_SQL = _course() + "SELECT * FROM classes"

CLASS_ROSTERS_SQL = _course() + (
    "SELECT class_id, roster_position AS position, student_id FROM roster"
)

READ_EXAMS_SQL = _course() + "SELECT * FROM exams"

READ_HOMEWORK_SQL = _course() + "SELECT * FROM homework"

READ_ASSIGNMENTS_SQL = _course() + "SELECT * FROM assignments_ok"

READ_EXERCISES_SQL = _course() + "SELECT * FROM exercises"

ASSIGNMENT_CATALOG_SQL = _course() + "SELECT * FROM catalog"

REAL_EXAM_ITEMS_SQL = _course() + "SELECT * FROM real_exam_items"

SEQUENCE_ATTEMPTS_SQL = with_ctes(SUBMISSIONS_CTE, FEATURES_CTE) + (
    "SELECT line_no, student_id, assignment_id, grade, attempt_no, best_grade, "
    "attempt_no <= first_success AS until_success FROM seq2"
)

ATTEMPT_FEATURES_SQL = with_ctes(SUBMISSIONS_CTE, FEATURES_CTE) + (
    "SELECT student_id, assignment_id, best_grade, n_attempts, first_time, success_time, "
    "first_grade, mean_grade, second_grade FROM features"
)

SUSPECT_FIRST_ATTEMPTS_SQL = with_ctes(SUBMISSIONS_CTE, FEATURES_CTE) + (
    "SELECT student_id, assignment_id, first_grade, attempts FROM features WHERE first_grade IN (0, 100)"
)

BEST_GRADES_SQL = with_ctes(SUBMISSIONS_CTE) + (
    "SELECT student_id, assignment_id, max(grade) AS best_grade FROM attempts GROUP BY student_id, assignment_id"
)

_OBLIGATIONS = """
exam_obligations AS (
  SELECT r.class_id, r.student_id, ce.exam_id, i.assignment_id
  FROM roster r
  JOIN (SELECT class_id, unnest(exam_ids) AS exam_id FROM classes) ce ON r.class_id = ce.class_id
  JOIN real_exam_items i ON i.exam_id = ce.exam_id
),
homework_obligations AS (
  SELECT r.class_id, r.student_id, h.assignment_id, h.n_assignments
  FROM roster r JOIN classes c ON r.class_id = c.class_id
  JOIN (SELECT homework_id, unnest(assignment_ids) AS assignment_id, n_assignments FROM homework) h
    ON c.homework_id = h.homework_id
),
best AS (SELECT student_id, assignment_id, max(grade) AS best_grade FROM attempts GROUP BY student_id, assignment_id),
weighted AS (
  SELECT o.class_id, o.student_id, o.exam_id, o.assignment_id, c.exercise_type, b.best_grade,
         CAST(b.best_grade * CASE c.exercise_type WHEN 'PROBLEM_TYPE_PROGRAMMING' THEN 0.1
                                  WHEN 'PROBLEM_TYPE_SINGLE_CHOICE' THEN 0.01 ELSE 10000 END
              AS DECIMAL(38, 2)) AS weighted
  FROM exam_obligations o JOIN best b ON o.student_id = b.student_id AND o.assignment_id = b.assignment_id
  JOIN catalog c ON o.assignment_id = c.assignment_id
),
totals AS (
  SELECT student_id, class_id, CAST(sum(weighted) AS DECIMAL(38, 2)) AS total FROM weighted GROUP BY student_id, class_id
),
exam_ranking AS (
  SELECT CAST(row_number() OVER (ORDER BY total DESC, student_id, class_id) - 1 AS BIGINT) AS position,
         student_id, class_id, total FROM totals
)"""

_RANKS = """
ranked_input AS (
  SELECT f.* FROM features f
  WHERE f.first_grade NOT IN (0, 100)
    AND f.assignment_id IN (SELECT assignment_id FROM catalog WHERE exercise_type = 'PROBLEM_TYPE_PROGRAMMING')
),
ranks AS (
  SELECT student_id, assignment_id, [
    1 - (row_number() OVER (PARTITION BY assignment_id ORDER BY best_grade DESC, success_time, n_attempts, student_id) - 1) / count(*) OVER (PARTITION BY assignment_id),
    1 - (row_number() OVER (PARTITION BY assignment_id ORDER BY first_grade DESC, student_id) - 1) / count(*) OVER (PARTITION BY assignment_id),
    1 - (row_number() OVER (PARTITION BY assignment_id ORDER BY mean_grade DESC, student_id) - 1) / count(*) OVER (PARTITION BY assignment_id),
    1 - (row_number() OVER (PARTITION BY assignment_id ORDER BY n_attempts, student_id) - 1) / count(*) OVER (PARTITION BY assignment_id),
    1 - (row_number() OVER (PARTITION BY assignment_id ORDER BY first_time, student_id) - 1) / count(*) OVER (PARTITION BY assignment_id),
    1 - (row_number() OVER (PARTITION BY assignment_id ORDER BY epoch_us(success_time) - epoch_us(first_time), student_id) - 1) / count(*) OVER (PARTITION BY assignment_id),
    1 - (row_number() OVER (PARTITION BY assignment_id ORDER BY second_grade DESC, student_id) - 1) / count(*) OVER (PARTITION BY assignment_id)
  ] AS ranks
  FROM ranked_input
),
profiles AS (
  SELECT o.student_id, o.class_id,
         [sum(r.ranks[1]) / max(o.n_assignments), sum(r.ranks[2]) / max(o.n_assignments),
          sum(r.ranks[3]) / max(o.n_assignments), sum(r.ranks[4]) / max(o.n_assignments),
          sum(r.ranks[5]) / max(o.n_assignments), sum(r.ranks[6]) / max(o.n_assignments),
          sum(r.ranks[7]) / max(o.n_assignments)] AS features
  FROM homework_obligations o JOIN ranks r ON o.student_id = r.student_id AND o.assignment_id = r.assignment_id
  GROUP BY o.student_id, o.class_id
),
scores AS (
  SELECT student_id, class_id,
         features[1] * 16.032989 + features[2] * 26.104059 + features[3] * -7.077603 + features[4] * 4.129807
         + features[5] * 17.625877 + features[6] * 9.693184 + features[7] * -0.755491 AS score
  FROM profiles
),
completed AS (
  SELECT s.class_id, s.student_id, s.score, false AS is_filled, CAST(NULL AS INTEGER) AS roster_position
  FROM scores s WHERE s.class_id IN (SELECT class_id FROM classes)
  UNION ALL
  SELECT r.class_id, r.student_id, 0.0 AS score, true AS is_filled, r.roster_position
  FROM roster r
  WHERE r.class_id IN (SELECT class_id FROM scores)
    AND NOT EXISTS (SELECT 1 FROM scores s WHERE s.class_id = r.class_id AND s.student_id = r.student_id)
),
predicted AS (
  SELECT class_id,
         CAST(row_number() OVER (PARTITION BY class_id ORDER BY round(score, 9) DESC, is_filled,
                                 roster_position NULLS FIRST, student_id) - 1 AS INTEGER) AS position,
         student_id, score, is_filled
  FROM completed WHERE student_id <> '2494'
)"""

EXAM_OBLIGATIONS_SQL = _course(_OBLIGATIONS) + "SELECT * FROM exam_obligations"

HOMEWORK_OBLIGATIONS_SQL = _course(_OBLIGATIONS) + "SELECT * FROM homework_obligations"

WEIGHTED_EXAM_GRADES_SQL = _course(_OBLIGATIONS) + "SELECT * FROM weighted"

EXAM_TOTALS_SQL = _course(_OBLIGATIONS) + "SELECT * FROM totals"

EXAM_RANKING_SQL = _course(_OBLIGATIONS) + "SELECT * FROM exam_ranking"

SUBMISSION_RANKS_SQL = _course(FEATURES_CTE, _OBLIGATIONS, _RANKS) + "SELECT * FROM ranks"

HOMEWORK_PROFILES_SQL = _course(FEATURES_CTE, _OBLIGATIONS, _RANKS) + "SELECT * FROM profiles"

LINEAR_SCORES_SQL = _course(FEATURES_CTE, _OBLIGATIONS, _RANKS) + "SELECT * FROM scores"

COMPLETE_ROSTER_SQL = _course(FEATURES_CTE, _OBLIGATIONS, _RANKS) + "SELECT * FROM completed"

PREDICTED_CLASS_RANKING_SQL = _course(FEATURES_CTE, _OBLIGATIONS, _RANKS) + "SELECT * FROM predicted"

TRAINING_TABLE_SQL = _course(FEATURES_CTE, _OBLIGATIONS, _RANKS) + (
    "SELECT p.student_id, p.class_id, p.features, e.position, e.total "
    "FROM profiles p JOIN exam_ranking e ON p.student_id = e.student_id AND p.class_id = e.class_id"
)

PREDICTED_RANKING_ACCURACY_SQL = _course(FEATURES_CTE, _OBLIGATIONS, _RANKS) + """
, shared AS (
  SELECT p.class_id, p.position AS predicted, e.position AS actual
  FROM (SELECT class_id, student_id, min(position) AS position FROM predicted GROUP BY class_id, student_id) p
  JOIN exam_ranking e ON p.class_id = e.class_id AND p.student_id = e.student_id
),
placed AS (
  SELECT class_id, row_number() OVER (PARTITION BY class_id ORDER BY predicted)
                   - row_number() OVER (PARTITION BY class_id ORDER BY actual) AS gap
  FROM shared
)
SELECT class_id, count(*) AS n_students,
       CASE WHEN count(*) > 1 THEN 1 - 6 * sum(gap * gap) / (count(*) * (count(*) * count(*) - 1)) END AS rank_correlation
FROM placed GROUP BY class_id"""

HOMEWORK_PROGRESS_SQL = _course() + """
, owed AS (
  SELECT DISTINCT r.class_id, r.student_id, h.assignment_id
  FROM roster r JOIN classes c ON r.class_id = c.class_id
  JOIN (SELECT homework_id, unnest(assignment_ids) AS assignment_id FROM homework) h ON c.homework_id = h.homework_id
)
SELECT o.class_id, o.student_id, count(DISTINCT o.assignment_id) AS n_assigned,
       count(DISTINCT a.assignment_id) AS n_attempted,
       count(DISTINCT CASE WHEN a.grade >= 90 THEN a.assignment_id END) AS n_passed,
       count(DISTINCT CASE WHEN a.grade >= 90 AND a.submit_time <= d.hard_due THEN a.assignment_id END) AS n_in_time
FROM owed o LEFT JOIN attempts a ON a.student_id = o.student_id AND a.assignment_id = o.assignment_id
LEFT JOIN assignments_ok d ON d.assignment_id = o.assignment_id
GROUP BY o.class_id, o.student_id"""
