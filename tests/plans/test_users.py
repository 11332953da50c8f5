"""Tests for the format, distribution and determinism of synthetic users."""

import logging
import re
from collections import Counter

from martsmith.plans.users import seed
from martsmith.plans.users.queries import app_users_seed
from tests.databases import create_embedded_database
from tests.rows import values, write_tables


def test_generates_one_well_formed_user_per_customer(spark, tmp_path):
    users = values(
        app_users_seed(
            spark, write_tables(tmp_path, customer=[(7 * n,) for n in range(5200)])
        )
    )
    assert [uid for uid, _, _ in users] == list(range(1, 5201))
    for uid, login, name in users:
        assert re.fullmatch(f"[a-z]_{uid}_[a-z]{{5}}", login) and re.fullmatch(
            "[A-Z][a-z]{5}", name
        )
    assert len({name for _, _, name in users}) > 5190
    for letters_at_position in zip(
        *(login[0] + login[-5:] + name for _, login, name in users)
    ):
        letter_counts = Counter(letters_at_position)
        assert len(letter_counts) == 26 and all(
            140 < count < 260 for count in letter_counts.values()
        )


def test_users_depend_on_seed_but_not_on_partitioning(spark, settings):
    users = values(seed.generate_synthetic_users(spark, 1, 100, seed=1))
    settings("spark.sql.leafNodeDefaultParallelism", "3")
    assert values(seed.generate_synthetic_users(spark, 1, 100, seed=1)) == users
    assert not set(values(seed.generate_synthetic_users(spark, 1, 100, seed=2))) & set(
        users
    )


def test_reseeding_inserts_only_missing_users_and_logs_five(spark, warehouse, caplog):
    caplog.set_level(logging.INFO, "martsmith")
    table = seed.get_user_table(spark, warehouse)
    for count in (10, 10, 25):
        seed.seed_users(table, count, seed=1)
    assert values(table.read()) == values(
        seed.generate_synthetic_users(spark, 1, 25, seed=1)
    )
    assert caplog.text.count("Stored user") == 3 * 5


def test_database_seeding_writes_same_users(spark):
    table = seed.seed_database_users(spark, create_embedded_database(spark), 25, seed=1)
    assert values(table.read()) == values(
        seed.generate_synthetic_users(spark, 1, 25, seed=1)
    )
