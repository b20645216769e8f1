"""A small university built in the test: two courses, three instances.

Course IV1351 is worth 7.5 credits in its first layout version and 15.0 in
the second, used from period P2; employee 2 is paid 650 an hour at salary
version 2 and 700 at version 7. The names are made up for the test; the
salaries, credits and hours are a worked example with known results.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from workledger.model import TABLES
from workledger.sources.tables import Tables

ENTERED = dt.datetime(2025, 1, 15, 12, 0, 0)

ROWS = {
    "person": [(f"PN{k}", f"First{k}", f"Last{k}", f"p{k}@example.edu", "000", "Street 1")
               for k in range(1, 7)],
    "department": [(1, "Computer Science", 1), (2, "Mathematics", 4)],
    "employee": [(1, "PN1", 1, "Professor", "lectures", None),
                 (2, "PN2", 1, "Senior Lecturer", "labs", 1),
                 (3, "PN3", 1, "Lecturer", "exams", 2),
                 (4, "PN4", 2, "Professor", "lectures", None),
                 (5, "PN5", 2, "Senior Lecturer", "seminars", 4),
                 (6, "PN6", 1, "Teaching Assistant", "labs", 2)],
    "course_layout": [("IV1351", "Data Storage Paradigms"), ("IX1500", "Discrete Mathematics")],
    "course_layout_version": [(1, "IV1351", 1, D("7.5"), 50, 250),
                              (2, "IX1500", 1, D("7.5"), 50, 150),
                              (3, "IV1351", 2, D("15.0"), 50, 250)],
    "course_instance": [("2025-50001", "IV1351", 1, 2025, "P1", 180),
                        ("2025-50273", "IV1351", 2, 2025, "P2", 200),
                        ("2025-50413", "IX1500", 1, 2025, "P1", 150)],
    "teaching_activity": [(1, "Lecture", D("3.60"), False), (2, "Lab", D("2.40"), False),
                          (3, "Tutorial", D("2.40"), False), (4, "Seminar", D("1.80"), False),
                          (5, "Other", D("1.00"), False), (6, "Administration", D("1.00"), True),
                          (7, "Examination", D("1.00"), True)],
    "derived_activity_coeffs": [(6, D("28.0000"), D("2.0000"), D("0.2000")),
                                (7, D("32.0000"), D("0.0000"), D("0.7250"))],
    "allocation_rule": [(4,)],
    "employee_salary_history": [(1, 1, 1, D("950.00")), (2, 2, 1, D("650.00")),
                                (3, 3, 1, D("550.00")), (4, 4, 1, D("900.00")),
                                (5, 5, 1, D("620.00")), (6, 6, 1, D("350.00")),
                                (7, 2, 2, D("700.00"))],
}

_PLANS = {"2025-50273": [20, 40, 80, 80, 650], "2025-50413": [44, 0, 0, 64, 200],
          "2025-50001": [16, 24, 40, 40, 120]}
ROWS["planned_activity"] = [
    (n, inst, act, D(hours))
    for n, (inst, act, hours) in enumerate(
        ((inst, act + 1, hours) for inst, hs in _PLANS.items() for act, hours in enumerate(hs)),
        start=1)
]

_A, _B, _C = "2025-50001", "2025-50273", "2025-50413"
# (id, instance, employee, activity, salary version, hours)
_ALLOCS = [(1, _B, 2, 1, 7, "43.20"), (2, _B, 3, 1, 3, "28.80"), (3, _B, 6, 2, 6, "96.00"),
           (4, _B, 2, 3, 7, "96.00"), (5, _B, 6, 3, 6, "96.00"), (6, _B, 5, 4, 5, "144.00"),
           (7, _B, 3, 5, 3, "650.00"), (8, _B, 3, 6, 3, "98.00"), (9, _B, 2, 7, 7, "177.00"),
           (10, _C, 4, 1, 4, "158.40"), (11, _C, 5, 4, 5, "115.20"), (12, _C, 3, 5, 3, "200.00"),
           (13, _C, 3, 6, 3, "73.00"), (14, _C, 4, 7, 4, "140.75"), (15, _A, 1, 1, 1, "57.60"),
           (16, _A, 6, 2, 6, "57.60"), (17, _A, 2, 3, 2, "96.00"), (18, _A, 5, 4, 5, "72.00"),
           (19, _A, 3, 5, 3, "120.00"), (20, _A, 3, 6, 3, "79.00"), (21, _A, 1, 7, 1, "162.50")]
ROWS["allocation"] = [(i, emp, inst, act, ver, D(h), ENTERED)
                      for i, inst, emp, act, ver, h in _ALLOCS]


def fixture_tables(spark, **changes) -> Tables:
    """The small university, with any table's rows replaced by ``changes``."""
    frames = {}
    for name, rows in {**ROWS, **changes}.items():
        frames[name] = spark.createDataFrame(rows, TABLES[name].schema)
    return Tables(spark, "unused", frames)
