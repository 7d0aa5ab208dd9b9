"""Edge cases within the source tables' key constraints: hot keys, ties, nulls, boundary values and unusual text.

All questions, responses, SQL statements and malformed values in this file are synthetic test data.
"""

from datetime import UTC, date, datetime, timedelta
from itertools import product

from tests.support import SourceFolder

LONG_LITERAL = "'" + "it''s a DROP " * 4000 + "'"

QUESTIONS = [
    None,
    "",
    " \n",
    "smartphone share by pin_code",
    "PINS",
    "éphone, phoné and \U0001d400phone",
    "contact  number",
    "(Staff Identifiers)",
    "bonuses or bonuss?",
    "reshaped churn by circle",
    "SHAP for emailers",
    "TOP\xa0 3 circles by churn",
    "top 3x or 7 LOWEST circles by churn",
    "top 0 circles by churn",
    "top ٣ circles by churn",
    "top " + "9" * 400 + " circles by churn",
    "top 0 circles by ARPU",
    "नेटवर्क " * 5000 + "salary",
    'a "quoted",\r\nback\\slashed question',
]

STATEMENTS = [
    None,
    "",
    "　",
    ";",
    ";;",
    "SELECT 1 ; ",
    "SELECT ';'",
    "SELECT '--'",
    "(SELECT 1)",
    "ſelect 1",
    "selected",
    "select1",
    "SELECT 'DROP', \"it's\", 'b' FROM subscribers",
    "SELECT 'never closed DROP",
    f"SELECT {LONG_LITERAL} FROM subscribers",
    "SELECT dropé, asset FROM subscribers",
    "SELECT a FROM SYS\xa0.config",
    "SELECT DISTINCT\n* FROM subscribers",
    "SELECT* FROM subscribers",
    "SELECT s . * FROM subscribers s",
    "SELECT 2.*3",
    "SELECT épin FROM subscribers",
    "SELECT pin_code FROM `Network_Sites` JOIN subscribers_csv",
    "WITH c AS (SELECT zone FROM subscribers) SELECT zone FROM c",
    "SELECT 1 FROM subscribers, model_scores limit\t200;;",
    "SELECT 1 LIMIT 000000000000000000000000200",
    "SELECT 1 Limit 201 ;",
    "SELECT 1 LIMIT " + "9" * 400,
    "SELECT 1 LIMIT 5 OFFSET 2",
    "SELECT 1 éLIMIT 500",
    "SELECT 1 LIMIT 5; ;",
]

REPLIES = [
    "```sql```SELECT 1",
    "```\nSELECT 2\n``` then ```SQL\nSELECT 3\n```",
    "```sql\nSELECT 4",
    "````sql SELECT 5````",
    "Query\xa0: sql: nothing here",
    "preselected _select (SeLeCt zone FROM subscribers)",
    *STATEMENTS,
]


def add_edge_cases(source: SourceFolder) -> None:
    _add_subscriber_edge_cases(source)
    _add_text_export_edge_cases(source)
    _add_ticket_edge_cases(source)
    _add_small_table_edge_cases(source)
    _add_prediction_edge_cases(source)
    _add_assistant_edge_cases(source)


def _add_subscriber_edge_cases(source: SourceFolder) -> None:
    rows = source.rows("subscribers")
    base_row = rows[0]
    tied_rows = [
        base_row | {"subscriber_id": f"twin-{n}", "churn_flag_30d": n % 7 == 0}
        for n in range(500)
    ]
    boundary_rows = [
        base_row
        | {
            "subscriber_id": f"edge-{value}",
            "churn_flag_30d": value > 59,
            "circle": " Ünique\n",
        }
        | dict.fromkeys(
            ("tenure_months", "days_since_last_recharge", "complaints_6m"), int(value)
        )
        | dict.fromkeys(
            ("avg_sinr_db", "site_congestion_score", "drop_call_rate_pct"), value
        )
        | dict.fromkeys(
            ("arpu_last_month_inr", "avg_recharge_gap_days", "arpu_6m_avg_inr"), value
        )
        for value in (
            -31.0,
            -1.0,
            0.0,
            0.5,
            1.0,
            3.0,
            4.0,
            5.0,
            7.0,
            8.0,
            15.0,
            30.0,
            60.0,
            61.0,
            70.0,
            150.0,
            250.0,
        )
    ]
    sparse_rows = [
        {"subscriber_id": "nothing-known", "churn_flag_30d": True},
        {
            "subscriber_id": " padded ",
            "churn_flag_30d": False,
            "circle": "\xa0",
            "churn_reason": " ",
        },
        {
            "subscriber_id": "\U0001d400",
            "churn_flag_30d": True,
            "circle": "\U0001d400",
            "churn_reason": "x" * 9000,
        },
        {
            "subscriber_id": "Ａ",
            "churn_flag_30d": True,
            "circle": "Ａ",
            "churn_date": date(2026, 10, 1),
        },
    ]
    source.replace(
        "subscribers", rows + tied_rows + boundary_rows + sparse_rows + [rows[1]] * 600
    )


def _add_text_export_edge_cases(source: SourceFolder) -> None:
    rows = source.rows("subscribers_csv")
    dirty = [
        *(
            {"subscriber_id": text}
            for text in (None, " ", " again", "again\n", "AGAIN")
        ),
        *(
            {"is_5g_active": text}
            for text in ("maybe", "1.0", " Y ", "-0", "+.1e1", "")
        ),
        *(
            {"join_date": text}
            for text in ("2024-02-29", "2023-02-29", "2024-2-9", "2024-02-29 24:00:00")
        ),
        *(
            {"join_date": text}
            for text in ("2024-02-29T10:00:00", "2024-02-29 23:59:59\n", "२०२४-०२-२९")
        ),
        *(
            {"arpu_last_month_inr": text}
            for text in ("1e999", "Infinity", "1d", "0x10", ".5", "5.", "+1E-2", "१")
        ),
    ]
    duplicates = [
        {"subscriber_id": "hot", "is_5g_active": "?" if n < 3 else "no"}
        for n in range(300)
    ]
    lines = [
        {"line_no": 10**6 + n, "subscriber_id": f"line-{n}"} | line
        for n, line in enumerate(dirty + duplicates)
    ]
    source.replace("subscribers_csv", rows + lines[::-1])


def _add_ticket_edge_cases(source: SourceFolder) -> None:
    rows = source.rows("service_requests")
    skewed = [
        rows[n]
        | {"sr_id": f"hot-{n}", "subscriber_id": (None, "twin-0", "twin-0 ")[n % 3]}
        for n in range(900)
    ]
    status_variants = [
        {"sr_id": f"status-{n}", "subscriber_id": "twin-1", "status": status}
        for n, status in enumerate((None, "", "\xa0CLOSED\n", "closed.", "not closed"))
    ]
    anonymous = [{"sr_id": "nobody", "sr_category": "Only anonymous"}]
    source.replace(
        "service_requests",
        rows + skewed + status_variants + anonymous + [rows[0]] * 900,
    )


def _add_small_table_edge_cases(source: SourceFolder) -> None:
    sites = [site | {"backhaul": None} for site in source.rows("network_sites")]
    source.replace("network_sites", [*sites, {"site_id": "bare", "circle": "Ünique"}])
    null_kpi_row = {
        "month_end": date(2020, 1, 31),
        "circle": "Ünique",
        "circle_code": "UQ",
    }
    source.replace(
        "circle_monthly_kpi", [*source.rows("circle_monthly_kpi"), null_kpi_row]
    )
    rounding_ties = [
        {
            "circle": "Ünique",
            "circle_code": "UQ",
            "churn_actual_pct": 2.125,
            "churn_ceiling_fy27_pct": 2.1,
        },
        {
            "circle": "Below",
            "circle_code": "BL",
            "churn_actual_pct": 2.1,
            "churn_ceiling_fy27_pct": 2.125,
        },
    ]
    source.replace("circle_targets", source.rows("circle_targets") + rounding_ties)

    circle_code = source.rows("subscribers")[0]["circle_code"]
    active_offer = {
        "approval_status": " Active",
        "valid_from": date(2026, 8, 31),
        "valid_to": date(2026, 8, 31),
    }
    arpu_bands = ("Any", "<150", ">150", "0.5-150", "any", "5 - 9", None)
    eligibility_rules = product(
        arpu_bands, ("ALL", f"{circle_code}, {circle_code},", "ALL,X", None)
    )
    offers = [
        active_offer
        | {"offer_code": f"odd-{n}", "arpu_band_inr": band, "approved_circles": circles}
        for n, (band, circles) in enumerate(eligibility_rules)
    ]
    offers = [
        offer | {"expected_uplift_pct": (None, 90.0, 95.0)[n % 3]}
        for n, offer in enumerate(offers)
    ]
    source.replace("offer_catalogue", source.rows("offer_catalogue") + offers)


def _add_prediction_edge_cases(source: SourceFolder) -> None:
    def make_predictions(
        model_name: str, datasets: tuple[str, ...], outcomes: list[tuple[int, float]]
    ) -> list[dict]:
        return [
            {
                "subscriber_id": f"twin-{n}",
                "model_name": model_name,
                "dataset": datasets[n % len(datasets)],
                "actual_churn": label,
                "churn_probability": score,
            }
            for n, (label, score) in enumerate(outcomes)
        ]

    holdout_splits = ("Validation", "Test")
    all_tied = make_predictions(
        "all_tied",
        ("Train", *holdout_splits),
        [(int(n % 4 == 0), 0.5) for n in range(400)],
    )
    rows = [
        *all_tied,
        *all_tied[1:3] * 90,
        *make_predictions(
            "on_thresholds",
            holdout_splits,
            [(int(n % 3 == 0), n // 2 / 100) for n in range(202)],
        ),
        *make_predictions(
            "no_churners", holdout_splits, [(0, n / 40) for n in range(40)]
        ),
        *make_predictions(
            "only_churners", holdout_splits, [(1, n / 6) for n in range(1, 7)]
        ),
        *make_predictions("only_trained", ("Train",), [(1, 0.9), (0, 0.1)]),
        *make_predictions(
            "timid", holdout_splits, [(n % 3 // 2, n / 1000) for n in range(30)]
        ),
    ]
    source.replace("model_scores", source.rows("model_scores") + rows)


def _add_assistant_edge_cases(source: SourceFolder) -> None:
    midnight = datetime(2026, 9, 2, tzinfo=UTC)
    qa_pairs = [(question, "SELECT zone FROM subscribers") for question in QUESTIONS]
    qa_pairs += [("Churn by zone?", response) for response in REPLIES]
    requests = [
        {
            "request_id": -n,
            "requested_at": midnight + timedelta(microseconds=n % 3 - 1),
            "question": question,
            "llm_response": response,
            "db_rows": (None, 200, 201)[n % 3],
            "db_error": "" if n % 11 == 0 else None,
        }
        for n, (question, response) in enumerate(qa_pairs, start=1)
    ]
    source.replace(
        "assistant_requests",
        source.rows("assistant_requests") + requests + requests[11:12] * 100,
    )

    columns = [
        None,
        [],
        [
            None,
            "",
            "__",
            "Subscriber ID",
            "subscriberid",
            "PIN",
            "pin_code",
            "e-mail",
            "Straße Token",
        ],
    ]
    submissions = [
        {
            "submission_id": -n,
            "submitted_at": midnight,
            "sql_text": sql_text,
            "result_columns": columns[n % 3],
        }
        for n, sql_text in enumerate(STATEMENTS, start=1)
    ]
    source.replace("sql_submissions", source.rows("sql_submissions") + submissions * 2)
