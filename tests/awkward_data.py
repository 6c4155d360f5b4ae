"""Synthetic data directories with schema-valid edge cases: boundary values, ties, nulls and special characters."""

import csv
import io
import random
from datetime import datetime

from tests.samples import HEADER, write_data_dir
from tillstar.sources.tables import PURCHASE_COLUMNS
from tillstar.warehouse.schema import DIMENSIONS, SEASONS

IDS = [1, 1, 1, 1, 1, 0, -7, 2, 3, 5, 2**31, 2**53 + 1, 2**62, -(2**62)]
TEXTS = [
    "",
    " ",
    "Tops",
    "tops",
    "Tops ",
    "a,b",
    '"',
    "\\",
    "${x}",
    "%2F",
    "nan",
    "é",
    "é",
    "�",
    "😀",
    "a\nb",
]
AMOUNTS = ["0.01", "10", "10", "50", "100", "100.01", "50000", "99999999.99"]
INTEGERS = [-(2**31), -1, 0, 1, 4, 5, 7, 30, 100, 101, 365, 2**31 - 1]
STAGED_DECIMALS = [
    "-0.005",
    "0.004",
    "0.995",
    "5.004999",
    "5.005",
    "9.995",
    "99999999.995",
    "99999999999999.999999",
]
TIMES = [
    datetime(1500, 3, 1),
    datetime(1969, 12, 31, 23, 59),
    datetime(2025, 3, 1),
    datetime(2025, 3, 2),
]


def empty_folder(folder):
    return write_data_dir(folder, **{table.name: [] for table in DIMENSIONS})


def awkward_folder(folder, seed=0):
    rng = random.Random(seed)
    dimension_keys = sorted(set(IDS))
    foreign_keys = {table.key: [*IDS, None] for table in DIMENSIONS}

    def generate_rows(count, choices, null_rate=0.0):
        return [
            {
                name: None if rng.random() < null_rate else rng.choice(values)
                for name, values in choices.items()
            }
            for _ in range(count)
        ]

    def generate_keyed_rows(key_column, ids, choices, null_rate=0.0):
        return [
            {key_column: row_id, **row}
            for row_id, row in zip(ids, generate_rows(len(ids), choices, null_rate))
        ]

    def sample_sparse_ids(count):
        return rng.sample(
            [*range(-150, 150), *range(4_000, 4_200), *range(2**62, 2**62 + 50)], count
        )

    def inject_faults(valid_rows, faults):
        return [
            row | dict(rng.sample(list(fault.items()), 2))
            for row, fault in zip(valid_rows, faults)
        ]

    flag_values = ["Yes", "No", "yes", ""]
    purchase_choices = {
        **dict.fromkeys(PURCHASE_COLUMNS, TEXTS),
        **dict.fromkeys(
            ["subscription_status", "discount_applied", "promo_code_used"], flag_values
        ),
        "customer_id": [*IDS, *range(100, 120)],
        "age": [*INTEGERS, *range(18, 70, 3)],
        "purchase_amount": AMOUNTS,
        "review_rating": [1.0, 2.9, 3.0, 3.1, 3.55, 4.0, 4.005, 5.0, None],
        "previous_purchases": INTEGERS,
        "frequency_of_purchases": ["Weekly", "Monthly", "Quarterly", "Annually", ""],
    }
    customer_choices = {
        "age": [18, 40, 120, 121, 2**31 - 1],
        "age_group": TEXTS[:3],
        "gender": ["Female", "Female", "Male", ""],
        "subscription_status": [True, False],
    }
    fact_choices = {
        **foreign_keys,
        **dict.fromkeys(["size", "color", "sentiment_class"], TEXTS),
        **dict.fromkeys(["review_rating_imputed", "discount_applied"], [True, False]),
        **dict.fromkeys(["previous_purchases", "purchase_frequency_days"], INTEGERS),
        **dict.fromkeys(
            ["estimated_clv", "estimated_annual_spend"],
            ["-9999999999.99", "0", "5", "9999999999.99"],
        ),
        "season": [*SEASONS, *SEASONS, "", "Monsoon", "😀", "�"],
        "loyalty_segment": ["Loyal", "nan", ""],
        "review_rating": ["1", "3", "3.01", "4", "5"],
        "purchase_amount": AMOUNTS,
    }
    fault_choices = {
        **{
            name: [*values, "x" * 51]
            for name, values in fact_choices.items()
            if values is TEXTS
        },
        **dict.fromkeys(
            ["review_rating", "purchase_amount", "estimated_clv"], STAGED_DECIMALS
        ),
        **dict.fromkeys(
            [
                "purchase_id",
                "product_id",
                "previous_purchases",
                "purchase_frequency_days",
            ],
            INTEGERS,
        ),
    }
    timing_choices = {
        "batch_id": range(12),
        "purchased_at": [*TIMES, None],
        "sent_at": TIMES,
    }
    events = [
        row | timing
        for row, timing in zip(
            generate_keyed_rows(
                "event_id", sample_sparse_ids(150), purchase_choices, 0.05
            ),
            generate_rows(150, timing_choices),
        )
    ]
    events[0]["purchase_amount"], events[1]["review_rating"] = "-99999999.99", 1e300
    purchase_ids = sample_sparse_ids(300)
    staged_rows = generate_rows(
        200,
        {
            "purchase_id": [*purchase_ids[:60], *range(900, 940)],
            "purchase_amount": AMOUNTS,
        },
    )

    return write_data_dir(
        folder,
        raw_purchases=generate_keyed_rows(
            "source_row", sample_sparse_ids(200), purchase_choices, 0.1
        ),
        csv_lines=_csv_lines(generate_rows(90, purchase_choices, 0.1)),
        purchase_feed=events + events[::7],
        dim_customers=generate_keyed_rows(
            "customer_id", [*dimension_keys, 99], customer_choices
        ),
        dim_products=generate_keyed_rows(
            "product_id",
            [*dimension_keys, 99],
            {"item_name": TEXTS, "category": ["Shoes", "Coats", *TEXTS[:3]]},
        ),
        dim_locations=generate_keyed_rows(
            "location_id", dimension_keys, {"location_name": TEXTS}
        ),
        dim_shipping=generate_keyed_rows(
            "shipping_id", dimension_keys, {"shipping_type": TEXTS}
        ),
        dim_payment=generate_keyed_rows(
            "payment_id", dimension_keys, {"payment_method": TEXTS}
        ),
        fact_purchases=generate_keyed_rows("purchase_id", purchase_ids, fact_choices),
        staged_customers=generate_rows(
            60,
            {**customer_choices, "customer_id": [*IDS, 50, 51], "age": INTEGERS},
            0.1,
        ),
        staged_purchases=inject_faults(
            staged_rows[:120], generate_rows(120, fault_choices, 0.1)
        )
        + staged_rows[120:],
        delete_requests=generate_rows(
            12, dict.fromkeys(foreign_keys, [*IDS, 98, 99, 99]), 0.5
        ),
        discount_trial=generate_rows(
            200, {**fact_choices, "purchase_amount": [*AMOUNTS, "0", "-1"]}, 0.05
        ),
    )


def _csv_lines(purchases):
    """Build lines for three CSV files: a valid row for every customer, the edge-case rows, and a partial header."""

    def to_csv_line(values):
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(values)
        return buffer.getvalue().replace("\n", " ")

    rows_with_customer = [row for row in purchases if row["customer_id"] is not None]
    line_template = "{},{},Male,Hat,{},{},Ohio,M,Red,Fall,,No,Van,No,No,3,Card,Weekly"
    valid_lines = [
        line_template.format(
            row["customer_id"], 20 + i, ("Tops", "😀")[i % 2], i % 4 + 1
        )
        for i, row in enumerate(rows_with_customer)
    ]
    edge_case_lines = [
        to_csv_line(row[name] for name in PURCHASE_COLUMNS)
        for row in rows_with_customer
    ]
    files = {
        "Z 1%.csv": [HEADER, *valid_lines],
        "a.csv": [HEADER.upper(), "", *edge_case_lines, "1", "," * 18],
        "b.csv": ["Age"],
    }
    return [
        {"file_name": name, "line_text": text}
        for name, lines in files.items()
        for text in lines
    ]
