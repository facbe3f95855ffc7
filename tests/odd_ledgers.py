"""Synthetic test ledgers with a high proportion of edge cases.

Values are sampled from small sets, so keys collide, versions tie and timestamps fall exactly on day,
run and tolerance boundaries. Every nullable column gets occasional nulls, and some rows are duplicated.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.tables import parse_utc

MICROSECOND = timedelta(microseconds=1)
OPEN_END_DATE = datetime(9999, 12, 31)

KEYS = [100000001, 100000002, 100000003, 100000004, 100000005, 500001]
CLASSIC_ACCOUNTS = [f"{key:023d}" for key in KEYS]
PLUS_ACCOUNTS = ["400000001", "400000002", "400000003", "100000001", "77", ""]
ACCOUNTS = CLASSIC_ACCOUNTS + PLUS_ACCOUNTS
BSBS = [
    "021111",
    "021111",
    "021111",
    "027100",
    "027100",
    "733000",
    "733000",
    "02 111",
    "1111",
    "021111\n",
    "",
]
SUB_PRODUCTS = ["EV", "EV", "EV", "EV", "EV", "V2", "ev", " EV", "EV\xa0", ""]
MARKETING_CODES = ["M1", "M1", "M2", "", "\tM1"]
TYPES = [
    "CARD",
    "TRANSFER",
    "SALARY",
    "SALARY",
    "INTEREST",
    "FEE",
    "salary",
    " CARD",
    "CHEQUE",
    "",
]
AMOUNTS = [
    Decimal(text)
    for text in "0 0.000000001 0.000000051 10.5 100 100 200 5000 5000 20000 50000".split()
]
DAYS = [
    parse_utc(f"2024-{day}")
    for day in "03-01 03-31 04-01 04-03 04-27 04-28 05-01 05-27 05-31 06-01 06-27 06-28".split()
]
TIMES_OF_DAY = [
    timedelta(0),
    timedelta(0),
    MICROSECOND,
    timedelta(hours=6),
    timedelta(days=1) - MICROSECOND,
]


class EdgeCaseLedgerGenerator:
    """Generates all source tables from a single seeded random number generator."""

    def __init__(self, seed: int) -> None:
        self.random = Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        return {
            "deposit_legs": self.deposit_legs(),
            "td_postings": self.many(
                120, self.td_posting, "posting_id", "rec_eff_from_ts", "rec_eff_to_ts"
            ),
            "card_postings": self.many(
                80, self.card_posting, "feed", "rec_eff_from_ts"
            ),
            "transaction_updates": self.many(200, self.transaction_update, "loaded_at"),
            "account_versions": self.many(
                160, self.account_version, "account_key", "acc_type"
            ),
            "deposit_accounts": self.many(30, self.deposit_account, "account_number"),
            "account_owners": self.many(40, self.account_owner, "account_number"),
            "customer_flags": self.many(
                200, self.customer_flag, "ocv_id", "summary_date"
            ),
            "flow_log": self.many(
                300,
                self.logged_flow,
                "flow_direction",
                "transaction_count",
                "_deleted_flg",
                "_insert_time",
            ),
            "bsb_directory": self.bsb_directory(),
            "product_mapping": self.product_mapping(),
            "portfolio_rules": self.portfolio_rules(),
        }

    def many(self, count: int, row_factory, *required_columns: str) -> list[dict]:
        return self.spoiled([row_factory() for _ in range(count)], *required_columns)

    def spoiled(self, rows: list[dict], *required_columns: str) -> list[dict]:
        """Null out about 5% of values outside `required_columns` and append 10% duplicate rows."""
        rows_with_nulls = [
            {
                name: value
                for name, value in row.items()
                if name in required_columns or self.random.random() > 0.05
            }
            for row in rows
        ]
        return rows_with_nulls + self.random.choices(rows_with_nulls, k=len(rows) // 10)

    def moment(self) -> datetime:
        return self.pick(DAYS) + self.pick(TIMES_OF_DAY)

    def deposit_legs(self) -> list[dict]:
        payment_legs = [leg for i in range(160) for leg in self.payment(f"P{i}")]
        legs_without_puid = [
            leg
            for _ in range(60)
            for leg in self.payment(self.pick([None, ""]), ACCOUNTS[:3])
        ]
        recurring_legs = [
            self.leg(
                account,
                "900000001",
                -self.pick(AMOUNTS),
                parse_utc("2024-03-04") + timedelta(days=interval_days * i),
            )
            | {"account_bsb": "025555"}
            for account, interval_days, num_payments in [
                (ACCOUNTS[0], 7, 11),
                (ACCOUNTS[1], 14, 5),
                (ACCOUNTS[2], 28, 4),
            ]
            for i in range(num_payments)
        ]
        unpaired_legs = [
            self.leg(self.pick(ACCOUNTS), None, self.signed_amount(), self.moment())
            for _ in range(100)
        ]
        # A paired leg with a null id would, by design, drop all unpaired rows and remove most of the test coverage.
        return self.spoiled(
            payment_legs, "core", "loaded_at", "transaction_id"
        ) + self.spoiled(
            legs_without_puid + recurring_legs + unpaired_legs, "core", "loaded_at"
        )

    def payment(self, puid: str | None, accounts: list[str] = ACCOUNTS) -> list[dict]:
        payer = self.pick(accounts)
        payee = self.pick(accounts)
        amount = self.pick(AMOUNTS)
        timestamp = self.moment()
        delay = (
            self.pick(
                [timedelta(0), timedelta(hours=48), timedelta(hours=48) + MICROSECOND]
            )
            if timestamp.day == 1
            else timedelta(0)
        )
        legs = [
            self.leg(payer, payee, -amount, timestamp),
            self.leg(payee, payer, amount, timestamp + delay),
            self.leg(payer, None, -AMOUNTS[3], timestamp),
        ]
        puid_column = self.pick(["transfer_puid", "payment_puid", "bpay_puid"])
        return [
            leg | {puid_column: puid} for leg in legs[: self.pick([1, 2, 2, 2, 2, 3])]
        ]

    def leg(
        self, account: str, other: str | None, amount: Decimal, timestamp: datetime
    ) -> dict:
        counterparty_prefix = self.pick(
            ["transfer_destination", "payment_other_entity"]
        )
        return {
            "transaction_id": self.pick([f"T{self.random.randrange(900)}"] * 40 + [""]),
            "core": self.pick(
                ["classic" if account in CLASSIC_ACCOUNTS else "plus"] * 30 + ["PLUS"]
            ),
            "transaction_datetime": timestamp,
            "transaction_type": self.pick(TYPES),
            "transaction_status": self.pick(["POSTED", "PENDING"]),
            "account_number": account,
            "account_bsb": self.pick(BSBS),
            "product_code": "DDA",
            "sub_product_code": self.pick(SUB_PRODUCTS),
            "marketing_code": self.pick(MARKETING_CODES),
            f"{counterparty_prefix}_account_number": other,
            f"{counterparty_prefix}_account_bsb": self.pick(BSBS),
            "transaction_amount": amount,
            "narrative": self.pick(["rent", 'a "gift",\n家賃', ""]),
            "loaded_at": timestamp
            + timedelta(days=self.pick([0, 0, 0, 1, -1, 30, 60])),
        }

    def signed_amount(self) -> Decimal:
        return self.pick(AMOUNTS) * self.pick([1, -1])

    def td_posting(self) -> dict:
        return {
            "posting_id": self.random.randrange(40),
            "acct_number": self.pick([*KEYS, -100000001]),
            "acct_bsb": self.pick(
                ["021-111", "021-111", "21111", "02-11-11", "021-11x", ""]
            ),
            "product_code": "CDA",
            "sub_product_code": self.pick(SUB_PRODUCTS),
            "txn_post_date": self.pick(
                [int(f"{day:%Y%m%d}") for day in DAYS]
                + [0, 20240230, 2024031, -2024031, 20241301]
            ),
            "tran_type": self.pick("CDDDXd"),
            "txn_amount_sign": self.pick(["+", "+", "-", ""]),
            "txn_amount": self.pick(AMOUNTS),
            "rec_eff_from_ts": self.pick(DAYS),
            "rec_eff_to_ts": self.pick(
                [parse_utc("9999-12-31")] * 5
                + [
                    parse_utc("2024-05-01"),
                    parse_utc("2024-06-01"),
                    parse_utc("2024-05-31"),
                ]
            ),
        }

    def card_posting(self) -> dict:
        return {
            "card_account": self.pick(["C1", "C2", ""]),
            "feed": self.pick([1, 1, 2, 7, 12, 13]),
            "rec_eff_from_ts": self.moment(),
            "mt_type": self.pick("DDCCMd"),
            "input_source": self.pick(["1", "1", "", "9"]),
            "org": self.pick(
                [Decimal(210), Decimal(210), Decimal("210.5"), Decimal(0)]
            ),
            "logo": self.pick([10, 10, 11]),
            "mt_amount": self.pick(
                [self.signed_amount(), Decimal("0.00000005"), Decimal("0.000000049")]
            ),
            "posting_flag": self.pick([0, 0, 0, 1]),
        }

    def transaction_update(self) -> dict:
        updated_at = self.pick(DAYS)
        return {
            "key_hash": self.pick([f"K{i}" for i in range(40)] + ["", "k1"]),
            "transaction_date": self.pick(DAYS).date(),
            "last_updated_date": updated_at.date(),
            "account_number": self.pick(ACCOUNTS[:2]),
            "transaction_type": self.pick(TYPES),
            "transaction_status": self.pick(["POSTED", "PENDING"]),
            "transaction_amount": self.signed_amount(),
            "channel": self.pick(["app", "Branch", "é"]),
            "loaded_at": updated_at + timedelta(days=self.pick([0, 0, 30])),
        }

    def account_version(self) -> dict:
        account_type, product = self.pick(
            [("DDA", "DDA")] * 3 + [("CDA", "CDA"), ("HL", "ILS"), ("DDA", "CDA")]
        )
        effective_from = self.moment().replace(tzinfo=None)
        effective_to = self.pick(DAYS).replace(tzinfo=None) - timedelta(
            seconds=self.pick([0, 1, 1, 2])
        )
        return {
            "account_key": self.pick(KEYS)
            + (700 * 10**9 if account_type == "HL" else 0),
            "acc_type": account_type,
            "product_code": product,
            "sub_product_code": self.pick(SUB_PRODUCTS),
            "bsb": Decimal(
                21111 if account_type == "CDA" else self.pick([1111, 1111, 7100])
            ),
            "cost_centre": self.pick([1111, 1111, 2222, 7100]),
            "src_eff_from_dttm": effective_from,
            "src_eff_to_dttm": self.pick(
                [
                    effective_to,
                    effective_to,
                    effective_to,
                    effective_from,
                    OPEN_END_DATE,
                ]
            ),
        }

    def deposit_account(self) -> dict:
        return {
            "account_number": self.pick(ACCOUNTS),
            "product_code": self.pick(["DDA", "DDA", "DDA", "CDA"]),
            "sub_product_code": self.pick(SUB_PRODUCTS),
            "marketing_code": self.pick(MARKETING_CODES),
        }

    def account_owner(self) -> dict:
        return self.deposit_account() | {
            "ocv_id": self.random.randrange(30),
            "legal_owner_indicator": self.pick("YYYYNy"),
        }

    def customer_flag(self) -> dict:
        return {
            "ocv_id": self.random.randrange(32),
            "summary_date": date.fromisoformat(
                self.pick(
                    "2023-12-31 2024-02-29 2024-03-31 2024-04-30 2024-05-31 2024-05-30 2024-06-30".split()
                )
            ),
            "all_retail_mfi_flag": self.pick([0, 1, 1, -1]),
        }

    def logged_flow(self) -> dict:
        run_date = self.pick(
            "1899-12-31 2023-09-15 2023-10-01 2023-11-20 2023-12-01 2023-12-15 2024-01-01 2024-02-20".split()
        )
        return {
            "row_key": self.pick([f"key{i}" for i in range(60)] + [""]),
            "hash_diff": self.pick(["aaa1", "aaa2", "b", ""]),
            "transaction_date": date(2023, 9, self.pick([1, 2, 3])),
            "flow_direction": self.pick(["IN", "OUT"]),
            "src_fi": self.pick(["Bank", " bank", ""]),
            "src_portfolio": self.pick(["Savings", "Zoo", "épargne"]),
            "dst_portfolio": self.pick(["Savings", "N/A"]),
            "transaction_type": self.pick(TYPES),
            "transaction_amount": self.pick(AMOUNTS[:5]),
            "transaction_count": self.pick([1, 10]),
            "_deleted_flg": self.pick([0] * 9 + [1, 1, 2]),
            "_insert_time": parse_utc(run_date)
            + self.pick([timedelta(0), timedelta(0), MICROSECOND]),
        }

    def bsb_directory(self) -> list[dict]:
        names_by_bsb = {
            "021111": ["Harrowmere Bank", "Harrowmere Bank"],
            "027100": ["Harrowmere Bank", None],
            "733000": ["Brév Bank", "brév bank\N{EM SPACE}"],
            "1111": [" ", ""],
            "": ["Other Bank"],
        }
        return [
            {"bsb_number": bsb, "fi_name": name}
            for bsb, names in names_by_bsb.items()
            for name in names
        ]

    def product_mapping(self) -> list[dict]:
        deal_types = [
            ("DDA", "EV"),
            ("CDA", "EV"),
            ("PLS", "EV|M1"),
            ("PLS", "EV|"),
            ("0210", "10"),
            ("210", "11"),
            ("2.1e2", "10"),
        ]
        mapping_rows = [
            {
                "division_name": self.pick(
                    ["Personal", "Personal", "Business", "personal "]
                ),
                "funds_type": self.pick(["Deposits", "Loans"]),
                "bu": self.pick(["Branches", "Cards", 'Odd, "quoted"\r\nunit']),
                "retail_mapping": self.pick(["Saving", ""]),
                "commercial_mapping": self.pick(["N/A", "Trade"]),
                "psgl_product_code": self.pick(["SAV", "SAV", "SAV", "V2PLUS"]),
                "profit_centre": profit_centre,
                "deal_type": product,
                "deal_subtype": sub_product,
            }
            for product, sub_product in deal_types
            for profit_centre in (111101, 710001, 2222, 71)
        ]
        return self.spoiled(mapping_rows)

    def portfolio_rules(self) -> list[dict]:
        rule_arms = [
            (
                1,
                "Savings",
                "Bonus",
                {
                    "division_name_in": ["Personal", "Personal", None],
                    "cost_centre_not_in": ["2222", None],
                },
            ),
            (
                1,
                "Savings",
                None,
                {
                    "funds_type_in": ["Deposits"],
                    "sub_product_code_in": ["EV", "V2", "EV|"],
                },
            ),
            (
                2,
                "Trade",
                "",
                {"commercial_mapping_not_in": ["N/A"], "cost_centre_not_in": ["1111"]},
            ),
            (3, "Cards", "Consumer_Cards", {"sub_product_code_in": ["10"]}),
            (3, "Cards", "Consumer Cards", {"sub_product_code_in": ["10", "11"]}),
            (4, "Never", "Never", {"bu_in": []}),
        ]
        return [
            {
                "arm_id": arm_id,
                "rule_no": rule_no,
                "v0": "Top",
                "portfolio": portfolio,
                "product_group": group,
                **conditions,
            }
            for arm_id, (rule_no, portfolio, group, conditions) in enumerate(rule_arms)
        ]
