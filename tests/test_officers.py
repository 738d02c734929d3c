from dataclasses import replace
from datetime import date

import pytest

from loanloom import jobs
from loanloom.plans.officers.directory import assemble_officers
from loanloom.settings import DEFAULTS
from loanloom.sources.schemas import create_literal_df
from tests.bank import Bank
from tests.comparing import values


@pytest.fixture
def campaign(bank) -> Bank:
    operations = {"A": 10, "B": 10, "C": 5, "D": -2}
    bank.add("officer_months", *(dict(user_id=login) for login in operations))
    facts = (
        dict(user_id=login, operations=n, repaid=1) for login, n in operations.items()
    )
    return bank.add("officer_facts", *facts)


def test_campaign_periods_are_configurable(spark, campaign):
    campaign.add("officer_facts", dict(user_id="A", period="202601", operations=5))
    settings = replace(DEFAULTS, campaign_periods=["202601", "202611"])
    assert max(values(jobs.officer_metrics(spark, campaign), "operations")) == 10
    assert (
        max(
            values(
                jobs.officer_metrics(spark, campaign, settings=settings), "operations"
            )
        )
        == 15
    )


def test_unmatched_staff_join_keys_produce_nulls(spark):
    def create_string_df(columns: str, *rows: tuple):
        return create_literal_df(
            spark, rows, ", ".join(f"{name} string" for name in columns.split())
        )

    officer_rows = [
        ("1", "U1 ", "01", "A"),
        ("2", "U2", "01", "A"),
        ("3", None, "98", "I"),
    ]
    officers_df = assemble_officers(
        create_string_df("officer_id user_id raw_branch flag", *officer_rows),
        create_string_df(
            "user_id group_id person_id", (" U1", "g", "p"), ("U2", "g", "gone")
        ),
        create_string_df("group_id group_name", ("g", "CREDITOS")),
        create_string_df("person_id name title_id", ("p", "Eva", "t")),
        create_string_df("title_id title", ("t", "CAJERO")),
    )
    assert values(officers_df) == [
        ("1", "U1", "01", "A", "CREDITOS", "Eva", "CAJERO"),
        ("2", "U2", "01", "A", "CREDITOS", None, None),
        ("3", None, "98", "I", None, None, None),
    ]
