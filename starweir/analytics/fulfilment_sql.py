"""DuckDB reference query for the order backlog over a warehouse extract, using a range join of lines to days."""

ORDER_BACKLOG = """
WITH lines AS (
    SELECT sales_territory_key, order_date::DATE AS ordered,
           if(ship_date < order_date, order_date, ship_date)::DATE AS shipped
    FROM fact_internet_sales
    WHERE order_date IS NOT NULL
), days AS (
    SELECT DISTINCT sales_territory_key, unnest([ordered, shipped]) AS day FROM lines
)
SELECT days.sales_territory_key, day, count(*) FILTER (ordered = day) AS ordered_lines,
       count(*) FILTER (shipped = day) AS shipped_lines,
       count(*) FILTER (shipped IS NULL OR shipped > day) AS open_lines
FROM days JOIN lines ON lines.sales_territory_key IS NOT DISTINCT FROM days.sales_territory_key AND ordered <= day
GROUP BY ALL
"""
