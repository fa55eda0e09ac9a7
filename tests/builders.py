"""Builders for small marketplace test datasets. All names, text and amounts are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.sources.schema import MONEY, TABLES

START = datetime(2025, 3, 1)

# Default column values per table. Primary keys increment from 1; other columns default to null.
_DEFAULTS = {
    "cities": {"city_name": "Town", "country": "UA"},
    "categories": {"category_name": "Goods"},
    "users": {"registered_at": START, "country": "UA", "city_id": 1},
    "user_profiles": {"user_id": 1, "has_pet_profile": True, "updated_at": START},
    "listings": {
        "seller_id": 1,
        "category_id": 1,
        "city_id": 1,
        "created_at": START,
        "status": "active",
        "view_count": 10,
    },
    "listing_promotions": {"listing_id": 1, "amount_paid": 5, "purchased_at": START},
    "view_bookings": {
        "listing_id": 1,
        "buyer_id": 1,
        "booking_fee": "2.50",
        "booked_at": START,
        "status": "confirmed",
    },
    "deals": {"booking_id": 1, "deal_amount": 100, "closed_at": START},
    "partner_discounts": {"user_id": 1, "used_at": START},
    "clickstream_events": {
        "user_id": 1,
        "event_type": "user_registered",
        "event_ts": START,
    },
    "listing_moderation_logs": {
        "listing_id": 1,
        "flagged_at": START,
        "resolved": False,
    },
    "listing_imports": {
        "sent_at": START,
        "listing_id": 1,
        "seller_id": 1,
        "category_id": 1,
        "city_id": 1,
        "created_at": "2025-03-01 00:00:00",
    },
    "moderation_resolutions": {"log_id": 1, "resolved_at": START},
    "booking_status_changes": {
        "booking_id": 1,
        "status": "confirmed",
        "status_changed_at": START,
    },
    "promotion_trials": {"listing_id": 1, "assigned_at": START, "treated": True},
}


def after_start(**offset):
    """Return `START` plus an offset given as `timedelta` keyword arguments."""
    return START + timedelta(**offset)


def arrow_table(name, rows):
    """Build an Arrow table from partial rows, filling omitted columns with defaults."""
    table = TABLES[name]
    records = []
    for row_id, row in enumerate(rows, start=1):
        assert set(row) <= set(table.columns), f"unknown columns in {row}"
        row = {table.key: row_id, "title": f"Offer {row_id}", **_DEFAULTS[name], **row}
        for field in table.fields:
            if field.type == MONEY and row.get(field.name) is not None:
                row[field.name] = Decimal(str(row[field.name]))
        records.append(row)
    return pa.Table.from_pylist(records, to_arrow_schema(table.struct))


def write_tables(output_dir, **tables):
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    assert set(tables) <= set(TABLES)
    for name in TABLES:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables(seed):
    """Generate tables with nulls, orphan rows, ties, duplicates, unusual text and skewed keys."""
    rng = random.Random(seed)
    choice = rng.choice

    def skewed_key(num_parents):
        """Return a foreign key. About a third are the hot key 1, and a few are orphans."""
        return (
            1
            if rng.random() < 1 / 3
            else rng.randint(1, num_parents + 1 + num_parents // 20)
        )

    def random_timestamp():
        """Sample from a few timestamps to cover ties, exact boundaries and a DST transition."""
        day = choice([0, 1, 3, 14, 28, 29, 29, 32, 45, 62, 106, 120])
        return after_start(
            days=day, hours=choice([0, 3]), microseconds=choice([0, 0, 0, 1])
        )

    def nullable(value):
        return None if rng.random() < 0.12 else value

    def random_amount():
        return nullable(
            choice([0, -5, "2.50", "19.99", "99999999.99", rng.randint(1, 500)])
        )

    def random_text(cardinality, length_limit):
        body = f"Їжак żółty {skewed_key(cardinality)}"
        return choice(
            [body] * 12
            + [
                body.upper(),
                f" {body}\t",
                body.replace(" ", " \r\n"),
                body.replace(" ", "\xa0"),
            ]
            + [
                "",
                " \t",
                'it\'s "%s" \\',
                "🐾" * length_limit,
                "🐾" * length_limit + str(skewed_key(3)),
            ]
        )

    def random_status():
        return nullable(
            choice(
                ["active"] * 6 + ["inactive"] * 2 + ["Active", "in_review", "s" * 21]
            )
        )

    def generate_rows(count, make_row, with_duplicates=False):
        rows = [make_row(row_id) for row_id in range(1, count + 1)]
        if with_duplicates:
            rows += [rows[0]] * (count // 3) + rng.sample(rows, count // 5)
        rng.shuffle(rows)
        return rows

    funnel_steps = ["user_registered", "pet_profile_created", "partner_discount_used"]
    raw_prices = ["12.5", " 7 ", "-0.01", "99999999.99", "007"] * 3
    raw_prices += [
        "",
        "1e3",
        "12,50",
        "NaN",
        "1.005",
        "123456789",
        "5\n",
        "\t5",
        "+5",
        ".5",
        "٣",
    ]
    raw_timestamps = [
        "2025-03-30 03:30:00",
        " 2024-02-29 23:59:59 ",
        "1582-10-10 00:00:00",
    ] * 5
    raw_timestamps += [
        "2025-02-30 00:00:00",
        "2025-03-01",
        "2025-03-01T10:00:00",
        "2025-3-1 1:00:00",
        "",
    ]
    raw_timestamps += [
        "2025-03-01 24:00:00",
        "2025-03-01 23:59:60",
        "0000-01-01 00:00:00",
    ]
    # Categories 1-6 form a chain, 7-9 form a cycle with 10 as a child, and 11 references itself.
    parent_ids = [None, 1, 2, 3, 4, 5, 9, 7, 8, 7, 11, 99]
    return {
        "cities": [
            {"city_name": name, "country": country}
            for name, country in [
                ("A", "UA"),
                ("A", "PL"),
                ("B", "UA"),
                ("C" * 51, "SK"),
            ]
        ]
        + [{"city_id": 50}],
        "categories": [
            {"category_name": f"Kind {i % 9}", "parent_id": parent_id}
            for i, parent_id in enumerate(parent_ids)
        ],
        "users": generate_rows(
            60,
            lambda row_id: {
                "user_id": row_id,
                "registered_at": random_timestamp(),
                "country": choice(["UA"] * 5 + ["PL"] * 4 + ["ua", "PL "]),
                "city_id": 1 if row_id == 1 else skewed_key(4),
                "email": nullable("e" * (101 if row_id % 20 == 0 else 100)),
            },
        ),
        "user_profiles": generate_rows(
            80,
            lambda row_id: {
                "profile_id": row_id,
                "user_id": skewed_key(60),
                "has_pet_profile": nullable(choice([True, True, False])),
                "pet_type": nullable(choice(["dog", "Dog", "cat ", "кіт"])),
                "pet_name": nullable(random_text(5, 50)),
                "updated_at": nullable(random_timestamp()),
            },
        ),
        "listings": generate_rows(
            200,
            lambda row_id: {
                "listing_id": row_id,
                "seller_id": 1 if row_id == 1 else skewed_key(60),
                "category_id": skewed_key(12),
                "city_id": skewed_key(4),
                "title": random_text(150, 200),
                "description": choice(
                    [None, random_text(150, 1000), f"Note {rng.randint(1, 60)}"]
                ),
                "price": random_amount(),
                "created_at": random_timestamp(),
                "status": random_status(),
                "view_count": nullable(choice([-31, -1, 0, 0, 1, 29, 30, 150])),
            },
        ),
        "listing_promotions": generate_rows(
            70,
            lambda row_id: {
                "promo_id": row_id,
                "listing_id": skewed_key(200),
                "promo_type": nullable(choice(["BUMP", "FRAME", "bump"])),
                "amount_paid": random_amount(),
                "purchased_at": nullable(random_timestamp()),
            },
        ),
        "view_bookings": generate_rows(
            150,
            lambda row_id: {
                "booking_id": row_id,
                "listing_id": skewed_key(200),
                "buyer_id": skewed_key(60),
                "booking_fee": random_amount(),
                "booked_at": nullable(random_timestamp()),
                "status": nullable(
                    choice(["confirmed", "cancelled"] * 3 + ["pending", "CONFIRMED"])
                ),
            },
        ),
        "deals": generate_rows(
            120,
            lambda row_id: {
                "deal_id": row_id,
                "booking_id": skewed_key(150),
                "deal_amount": random_amount(),
                "closed_at": nullable(random_timestamp()),
            },
        ),
        "partner_discounts": generate_rows(
            50,
            lambda row_id: {
                "discount_id": row_id,
                "user_id": skewed_key(60),
                "partner_name": nullable(choice(["Shop", "shop", "Vet"])),
                "discount_code": nullable(random_text(3, 50)),
                "used_at": nullable(random_timestamp()),
            },
        ),
        "clickstream_events": generate_rows(
            300,
            lambda row_id: {
                "event_id": row_id - 3,
                "user_id": nullable(skewed_key(60)),
                "event_type": nullable(
                    choice(funnel_steps * 4 + ["deal_closed", "￮", "🐾", "x" * 51])
                ),
                "event_ts": nullable(random_timestamp()),
            },
            with_duplicates=True,
        ),
        "listing_moderation_logs": generate_rows(
            90,
            lambda row_id: {
                "log_id": row_id,
                "listing_id": skewed_key(200),
                "flag_reason": nullable(choice(["SCAM_RISK", "REPOST", "scam_risk"])),
                "flagged_at": nullable(random_timestamp()),
                "resolved": nullable(choice([True, False])),
            },
            with_duplicates=True,
        ),
        "listing_imports": generate_rows(
            240,
            lambda row_id: {
                "import_id": row_id,
                "sent_at": random_timestamp(),
                "listing_id": nullable(
                    choice([skewed_key(200), 1000 + skewed_key(40)])
                ),
                "seller_id": choice([skewed_key(60)] * 20 + [None]),
                "title": nullable(
                    choice(
                        [
                            random_text(150, 200),
                            f"New {skewed_key(15)}",
                            f"NEW  {skewed_key(15)}",
                        ]
                    )
                ),
                "description": nullable(random_text(150, 1000)),
                "price": nullable(choice(raw_prices)),
                "created_at": nullable(choice(raw_timestamps)),
                "status": random_status(),
            },
            with_duplicates=True,
        ),
        "moderation_resolutions": generate_rows(
            120,
            lambda row_id: {
                "resolution_id": row_id,
                "log_id": skewed_key(90),
                "resolved_at": nullable(random_timestamp()),
            },
            with_duplicates=True,
        ),
        "booking_status_changes": generate_rows(
            450,
            lambda row_id: {
                "change_id": row_id,
                "booking_id": skewed_key(150),
                "status": nullable(
                    choice(["confirmed", "cancelled"] * 3 + ["pending", "canceled"])
                ),
                "status_changed_at": nullable(random_timestamp()),
            },
            with_duplicates=True,
        ),
        "promotion_trials": generate_rows(
            200,
            lambda row_id: {
                "trial_id": row_id,
                "listing_id": skewed_key(200),
                "assigned_at": random_timestamp(),
                "treated": choice([True, False]),
            },
        ),
    }
