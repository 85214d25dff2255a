"""The star schema: six fact tables and ten dimensions."""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from starweir.sources.tables import Table

KEY = LongType()
INT = IntegerType()
TEXT = StringType()
DATE = DateType()
MONEY = DecimalType(19, 4)

FACTS = (
    Table(
        "fact_finance",
        {
            "date_key": KEY,
            "organization_key": KEY,
            "department_group_key": KEY,
            "scenario_key": KEY,
            "account_key": KEY,
            "amount": MONEY,
        },
    ),
    Table(
        "fact_call_center",
        {
            "date_key": KEY,
            "shift": TEXT,
            "wage_type": TEXT,
            "calls": INT,
            "issues_raised": INT,
            "total_operators": INT,
            "average_time_per_issue": INT,
        },
    ),
    Table(
        "fact_survey_response",
        {"date_key": KEY, "customer_key": KEY, "product_category_key": KEY},
    ),
    Table(
        "fact_product_inventory",
        {
            "product_key": KEY,
            "movement_date": DATE,
            "unit_cost": MONEY,
            "units_out": INT,
            "units_balance": INT,
        },
        lookups=("movement_date",),
    ),
    Table(
        "fact_internet_sales",
        {
            "sales_order_number": TEXT,
            "sales_order_line_number": INT,
            "order_date_key": KEY,
            "product_key": KEY,
            "customer_key": KEY,
            "sales_territory_key": KEY,
            "order_quantity": INT,
            "sales_amount": MONEY,
            "tax_amt": MONEY,
            "freight": MONEY,
            "order_date": TimestampNTZType(),
            "ship_date": TimestampNTZType(),
        },
    ),
    Table(
        "fact_sales_quota",
        {
            "employee_key": KEY,
            "date_key": KEY,
            "calendar_year": INT,
            "calendar_quarter": INT,
            "sales_amount_quota": MONEY,
        },
        lookups=("calendar_year", "calendar_quarter"),
    ),
)


def _dimension(dim_name: str, **attributes) -> Table:
    key = f"{dim_name}_key"
    return Table(f"dim_{dim_name}", {key: KEY, **attributes}, key=(key,))


# These dimensions grow with the business, so no job assumes they fit in memory.
LARGE_DIMENSIONS = (
    _dimension(
        "product",
        english_product_name=TEXT,
        product_category_key=KEY,
        list_price=MONEY,
        standard_cost=MONEY,
        dealer_price=MONEY,
        safety_stock_level=INT,
        finished_goods_flag=BooleanType(),
    ),
    _dimension(
        "customer",
        gender=TEXT,
        marital_status=TEXT,
        birth_date=DATE,
        date_first_purchase=DATE,
    ),
    _dimension(
        "employee",
        parent_employee_key=KEY,
        sales_territory_key=KEY,
        first_name=TEXT,
        last_name=TEXT,
        title=TEXT,
        department_name=TEXT,
        gender=TEXT,
        birth_date=DATE,
        hire_date=DATE,
        vacation_hours=INT,
        base_rate=MONEY,
    ),
)

SMALL_DIMENSIONS = (
    _dimension(
        "date",
        full_date_alternate_key=DATE,
        calendar_year=INT,
        calendar_quarter=INT,
        month_number_of_year=INT,
        english_month_name=TEXT,
        week_number_of_year=INT,
    ),
    _dimension(
        "organization",
        organization_name=TEXT,
        percentage_of_ownership=TEXT,
        currency_key=KEY,
    ),
    _dimension("currency", currency_name=TEXT),
    _dimension("department_group", department_group_name=TEXT),
    _dimension("scenario", scenario_name=TEXT),
    _dimension("account", account_description=TEXT, account_type=TEXT),
    _dimension(
        "sales_territory",
        sales_territory_group=TEXT,
        sales_territory_country=TEXT,
        sales_territory_region=TEXT,
    ),
)

# An extract stores all small dimensions in one table, with `dim_name` as the discriminator column.
STACKED_DIMENSIONS = Table(
    "dim_lookup",
    {
        "member_key": KEY,
        "dim_name": TEXT,
        **{
            name: data_type
            for dimension in SMALL_DIMENSIONS
            for name, data_type in dimension.columns.items()
            if name not in dimension.key
        },
    },
    key=("dim_name", "member_key"),
)

WAREHOUSE_TABLES = {
    table.name: table for table in FACTS + LARGE_DIMENSIONS + SMALL_DIMENSIONS
}

# Attributes of the date dimension that identify a period.
QUARTER = ("calendar_year", "calendar_quarter")
MONTH = ("calendar_year", "month_number_of_year", "english_month_name")
WEEK = ("calendar_year", "week_number_of_year")
