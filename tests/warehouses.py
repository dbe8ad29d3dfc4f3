"""Helpers for building small test warehouses from synthetic data."""

import random
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillcast.sources.schemas import SCHEMAS
from tillcast.sources.warehouse import table_path

FIRST_DAY = date(2023, 6, 1)
LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1


def to_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_warehouse(warehouse_dir: Path, **tables: list[tuple]) -> str:
    """Write the five tables from rows in schema column order. Omitted tables are written empty."""
    warehouse_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])),
            table_path(str(warehouse_dir), name),
        )
    return str(warehouse_dir)


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


def calendar(n_days: int) -> list[tuple]:
    """Return dimdate rows whose ids are day offsets from ``FIRST_DAY``."""
    return [(offset, day(offset)) for offset in range(n_days)]


def make_product_row(
    product_id, category="Tea", price="2", cost="1", no_price=False, no_cost=False
) -> tuple:
    return (
        product_id,
        category,
        price and Decimal(price),
        cost and Decimal(cost),
        no_price,
        no_cost,
    )


def store(store_id, name="Shop", country="Norland", location="Mall") -> tuple:
    return store_id, name, "Town", country, location


def make_out_of_order_batches(source: str, n_batches: int) -> list[pa.Table]:
    """Randomly split all sales rows of a warehouse into batches, so that most rows arrive late."""
    sales = pq.read_table(table_path(source, "factsales"))
    shuffled_indices = random.Random(1).sample(range(len(sales)), len(sales))
    return [sales.take(shuffled_indices[i::n_batches]) for i in range(n_batches)]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build tables with nulls, orphan and extreme ids, similar names, duplicates and a hot key."""
    rng = random.Random(7)
    n_days = 330
    dimdate = [
        *calendar(n_days),
        (HIGHEST_ID, None),
        (LOWEST_ID, day(10)),
        (9000, day(n_days)),
    ]
    dimproduct = [
        make_product_row(1, "Tea", "3.1999", "1.0001"),
        make_product_row(2, "tea", "7.25", "8"),
        make_product_row(3, "Tea ", "0", "0.5"),
        make_product_row(4, 'Pots, "Pans" & `Lids`.', "120.5", "77.7777"),
        make_product_row(5, "", "1.5", "0.25"),
        make_product_row(6, None, "9.99", "4"),
        make_product_row(7, "\U0001f375 Matcha", "15", "6"),
        make_product_row(8, "～ Sundries", "2.2", "1.1"),
        make_product_row(9, "Tea", None, "1"),
        make_product_row(10, "Tea", "4", None),
        make_product_row(11, "store_id", "5", "1", no_price=True),
        make_product_row(12, "it's \\ odd", "5", "1", no_price=None),
        make_product_row(13, "Tea", "6", "2", no_cost=True),
        make_product_row(14, "tea", "6", "2", no_cost=None),
        make_product_row(LOWEST_ID, "cat_share_Tea", "11", "3"),
        make_product_row(20, "Sold once"),
        make_product_row(21, "Never sold"),
    ]
    names = [
        'A "quoted", name',
        "  padded ",
        "two\nlines",
        "cr\r\nlf\r",
        "back\\slash\\",
        "",
    ]
    names += [None, "\U0001f6d2", "～", "#hash", "x" * 3000, "Same", "Same", "null"]
    locations = [
        "Mall",
        "Mall",
        "Street",
        "Mall",
        "Street",
        "mall",
        "Mall",
        None,
        "Mall ",
    ]
    countries = ["Norland", "Sudland", None, "Norland", "NORLAND"]
    active_store_ids = [LOWEST_ID, HIGHEST_ID, *range(-2, 12)]
    dimstore = [
        store(
            store_id,
            names[i % len(names)],
            countries[i % len(countries)],
            locations[i % len(locations)],
        )
        for i, store_id in enumerate([*active_store_ids, *range(20, 29)])
    ]

    def maybe_corrupt(value, *bad_values):
        return rng.choice(bad_values) if rng.random() < 0.04 else value

    active_product_ids = [row[0] for row in dimproduct[:-2]]
    factsales = []
    for store_id in active_store_ids:
        product_weights = [rng.random() ** 2 for _ in active_product_ids]
        gap_start = rng.randrange(n_days)
        sale_probability = rng.choice([0.1, 0.6, 0.9])
        for offset in range(n_days):
            if gap_start <= offset < gap_start + 12 or rng.random() > sale_probability:
                continue
            for _ in range(rng.randint(1, 3 + 2 * (offset % 7 == 2))):
                product_id = maybe_corrupt(
                    rng.choices(active_product_ids, product_weights)[0], None, 999
                )
                date_id = maybe_corrupt(offset, None, 7777, HIGHEST_ID, LOWEST_ID)
                receipt_id = maybe_corrupt(
                    2 * offset - 100 + rng.randrange(2), None, LOWEST_ID, HIGHEST_ID
                )
                units = maybe_corrupt(rng.randint(1, 4), None, 0, -2)
                factsales.append(
                    (
                        maybe_corrupt(store_id, None, 555),
                        product_id,
                        date_id,
                        receipt_id,
                        units,
                    )
                )
    factsales += [(0, 1, 40, 5, 1)] * (len(factsales) // 2)
    factsales += [
        (20, 1, 3, 1, 2),  # Stores 20 and 21 have identical sales on a single day.
        (21, 1, 3, 1, 2),
        (22, 11, 5, 1, 3),  # Only unpriced products.
        (23, 1, 300, None, 3),  # Null receipt ids, and all units were returned.
        (23, 1, 301, None, -3),
        (24, 2, 7, 1, None),  # Null units.
        (25, 2, HIGHEST_ID, 1, 4),  # Only sales with a null date.
        (26, 6, 250, 1, 4),  # Only products with a null category.
        (556, 20, 9, 1, 1),  # A category sold only by a store missing from dimstore.
        (1, 1, 9000, 1, None),  # The last day has sales rows, but only null units.
    ]
    factinventory = [
        (
            maybe_corrupt(store_id, None, 555),
            maybe_corrupt(product_id, None, 999),
            maybe_corrupt(rng.randrange(40), None, -5),
        )
        for store_id in [*active_store_ids[2:], 27]
        for product_id in rng.choices([*active_product_ids, 21], k=rng.randint(1, 25))
    ]
    factinventory += [*factinventory[:9], (26, 1, None), (3, 1, 5000)]
    return {
        "factsales": factsales,
        "factinventory": factinventory,
        "dimdate": dimdate,
        "dimproduct": dimproduct,
        "dimstore": dimstore,
    }
