"""Plain SQL (DuckDB dialect) stating what the order queries return.

Tests run these over the same Parquet tables, registered as views under their
table names, and compare the results with the Spark operators. Rounding is done
on the decimal text of the double, which is how Spark rounds a double.
"""

RAW_ORDERS_CTE = r"""
with lines as (
  select dataset_id, file_path, line_no, line,
         regexp_matches(line, '^\s*$') as blank,
         trim(line, ' ' || chr(9) || chr(10) || chr(13)) as t
  from order_lines
),
objs as (
  select *, case when not blank and json_valid(t) and json_type(t::json) = 'OBJECT' then t::json end as j
  from lines
),
raw as (
  select dataset_id, file_path, line_no, line, blank,
         (not blank and j is null) as malformed,
         case when json_type(j, '$.order_id') = 'VARCHAR' then j->>'$.order_id' end as order_id,
         case when json_type(j, '$.customer_id') = 'VARCHAR' then j->>'$.customer_id' end as customer_id,
         case when json_type(j, '$.order_ts') = 'VARCHAR' then j->>'$.order_ts' end as order_ts,
         case when json_type(j, '$.product') = 'VARCHAR' then j->>'$.product' end as product,
         case when json_type(j, '$.status') = 'VARCHAR' then j->>'$.status' end as status,
         case when json_type(j, '$.quantity') in ('BIGINT', 'UBIGINT')
              then try_cast(j->>'$.quantity' as bigint) end as quantity,
         case when json_type(j, '$.unit_price') in ('BIGINT', 'UBIGINT', 'DOUBLE')
              then cast(j->>'$.unit_price' as double) end as unit_price
  from objs
),
curated_all as (
  select dataset_id, file_path, line_no, order_id, customer_id,
         case when regexp_matches(order_ts, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$')
              then try_cast(case when length(order_ts) = 10 then order_ts || 'T00:00:00+00:00'
                                 when regexp_matches(order_ts, '(Z|[+-]\d{2}:\d{2})$') then replace(order_ts, 'Z', '+00:00')
                                 else order_ts || '+00:00' end as timestamptz) end as order_ts,
         product, upper(status) as status, quantity, unit_price,
         cast(round(cast(cast(quantity::double * unit_price as varchar) as decimal(38, 12)), 2) as double) as gross_revenue,
         quantity::double * unit_price >= 100 as is_high_value,
         order_ts as raw_order_ts
  from raw
  where not blank and customer_id is not null
)
"""

PARSED_ORDERS_SQL = RAW_ORDERS_CTE + """
select dataset_id, file_path, line_no, order_id, customer_id, order_ts, product, status, quantity, unit_price
from raw where not blank
"""

MALFORMED_LINES_SQL = RAW_ORDERS_CTE + """
select dataset_id, file_path, line_no, line from raw where malformed
"""

CURATED_ORDERS_SQL = RAW_ORDERS_CTE + """
select order_id, customer_id, order_ts, product, status, quantity, unit_price, gross_revenue, is_high_value
from curated_all
"""

HIGH_VALUE_ROWS_SQL = CURATED_ORDERS_SQL + " where is_high_value"

RUN_METRICS_SQL = RAW_ORDERS_CTE + """
select (select count(*) from raw where not blank)::bigint as input_rows,
       count(*)::bigint as curated_rows,
       count(*) filter (where is_high_value)::bigint as high_value_orders,
       sum(gross_revenue::decimal(38, 2))::double as total_revenue,
       null::varchar as output_path
from curated_all
"""

RUN_METRICS_BY_DATASET_SQL = RAW_ORDERS_CTE + """
, m as (
  select dataset_id,
         count(*) filter (where not blank)::bigint as input_rows,
         count(*) filter (where not blank and customer_id is not null)::bigint as curated_rows
  from raw group by dataset_id
), c as (
  select dataset_id, count(*) filter (where is_high_value)::bigint as high_value_orders,
         sum(gross_revenue::decimal(38, 2))::double as total_revenue
  from curated_all group by dataset_id
)
select m.dataset_id, m.input_rows, m.curated_rows, coalesce(c.high_value_orders, 0)::bigint as high_value_orders,
       c.total_revenue, d.output_path
from m left join c using (dataset_id) left join datasets d using (dataset_id)
where m.input_rows > 0
"""

PREFLIGHT_PROFILE_SQL = RAW_ORDERS_CTE + r"""
select dataset_id,
       count(*)::bigint as input_rows,
       count(*) filter (where malformed)::bigint as malformed_lines,
       count(*) filter (where order_id is null)::bigint as null_order_id,
       count(*) filter (where customer_id is null)::bigint as null_customer_id,
       count(*) filter (where customer_id = '')::bigint as empty_customer_id,
       count(*) filter (where order_ts is null)::bigint as null_order_ts,
       count(*) filter (where order_ts is not null and not coalesce(
           regexp_matches(order_ts, '^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?)?$')
           and try_cast(case when length(order_ts) = 10 then order_ts || 'T00:00:00+00:00'
                             when regexp_matches(order_ts, '(Z|[+-]\d{2}:\d{2})$') then replace(order_ts, 'Z', '+00:00')
                             else order_ts || '+00:00' end as timestamptz) is not null, false))::bigint as bad_order_ts,
       count(*) filter (where product is null)::bigint as null_product,
       count(*) filter (where status is null)::bigint as null_status,
       count(*) filter (where quantity is null)::bigint as null_quantity,
       count(*) filter (where unit_price is null)::bigint as null_unit_price
from raw where not blank group by dataset_id
"""

STATUS_INVENTORY_SQL = RAW_ORDERS_CTE + """
select status as raw_status, upper(status) as status, count(*)::bigint as orders
from raw where not blank and customer_id is not null group by 1
"""

DUPLICATE_ORDER_IDS_SQL = RAW_ORDERS_CTE + """
select order_id, count(*)::bigint as occurrences, count(distinct line)::bigint as versions,
       count(distinct dataset_id)::bigint as datasets
from raw where not blank and order_id is not null group by order_id having count(*) >= 2
"""

RAW_FILE_PROFILE_SQL = RAW_ORDERS_CTE + """
select file_path, min(dataset_id) as dataset_id, count(*)::bigint as lines,
       count(*) filter (where blank)::bigint as blank_lines,
       count(*) filter (where malformed)::bigint as malformed_lines,
       count(*) filter (where not blank)::bigint as input_rows,
       count(*) filter (where not blank and customer_id is not null)::bigint as curated_rows,
       max(line_no)::bigint as last_line_no
from raw group by file_path
"""

_MEASURES = """count(*)::bigint as orders, count(*) filter (where is_high_value)::bigint as high_value_orders,
       sum(gross_revenue::decimal(38, 2))::double as total_revenue"""

REVENUE_BY_DAY_SQL = RAW_ORDERS_CTE + f"""
select cast(timezone('UTC', order_ts) as date) as order_date, {_MEASURES}
from curated_all group by 1
"""

REVENUE_BY_STATUS_SQL = RAW_ORDERS_CTE + f"""
select status, {_MEASURES} from curated_all group by 1
"""

CUSTOMER_ORDER_SUMMARY_SQL = RAW_ORDERS_CTE + f"""
select customer_id, {_MEASURES}, min(order_ts) as first_order_ts, max(order_ts) as last_order_ts
from curated_all group by 1
"""

TOP_CUSTOMERS_SQL = RAW_ORDERS_CTE + """
, s as (select customer_id, sum(gross_revenue::decimal(38, 2))::double as total_revenue from curated_all group by 1)
select * from (
  select row_number() over (order by total_revenue desc, encode(customer_id) asc)::int as rank, customer_id, total_revenue
  from s where total_revenue is not null
) where rank <= 100
"""

TOP_PRODUCTS_SQL = RAW_ORDERS_CTE + """
, s as (
  select dataset_id, product, count(*)::bigint as orders, sum(gross_revenue::decimal(38, 2))::double as total_revenue
  from curated_all where product is not null group by 1, 2
)
select dataset_id, rank, product, orders, total_revenue from (
  select *, row_number() over (partition by dataset_id order by total_revenue desc, encode(product) asc)::int as rank
  from s where total_revenue is not null
) where rank <= 5
"""

CUSTOMER_CONCENTRATION_SQL = RAW_ORDERS_CTE + """
, pc as (
  select dataset_id, customer_id, sum(gross_revenue::decimal(38, 2))::double as revenue, count(*) as orders
  from curated_all group by 1, 2
), tot as (
  select dataset_id, count(*)::bigint as customers, sum(orders)::bigint as orders,
         sum(revenue::decimal(38, 2))::double as total_revenue
  from pc group by 1
), top as (
  select dataset_id, customer_id as top_customer_id, revenue as top_customer_revenue from (
    select *, row_number() over (partition by dataset_id order by revenue desc, encode(customer_id)) as rn
    from pc where revenue is not null
  ) where rn = 1
)
select t.dataset_id, t.customers, t.orders, t.total_revenue, p.top_customer_id, p.top_customer_revenue,
       case when t.total_revenue > 0 then p.top_customer_revenue / t.total_revenue end as top_customer_share
from tot t left join top p using (dataset_id)
"""

CURATED_ORDER_DEDUP_SQL = RAW_ORDERS_CTE + """
select dataset_id, file_path, line_no, order_id, customer_id, order_ts, product, status, quantity, unit_price,
       gross_revenue, is_high_value, copies
from (
  select *, count(*) over (partition by order_id) as copies,
         row_number() over (partition by order_id order by order_ts is not null desc, order_ts desc,
                            encode(dataset_id) desc, encode(file_path) desc, line_no desc) as rn
  from curated_all where order_id is not null
) where rn = 1
union all
select dataset_id, file_path, line_no, order_id, customer_id, order_ts, product, status, quantity, unit_price,
       gross_revenue, is_high_value, 1::bigint as copies
from curated_all where order_id is null
"""

CUSTOMER_RETENTION_SQL = RAW_ORDERS_CTE + """
, months as (
  select distinct customer_id, date_trunc('month', order_ts at time zone 'UTC')::date as m
  from curated_all where order_ts is not null
),
firsts as (select customer_id, min(m) as cohort from months group by 1),
sizes as (select cohort, count(*) as n from firsts group by 1)
select cohort as cohort_month, date_diff('month', cohort, m)::int as months_later, count(*) as customers, any_value(n) as cohort_size
from months join firsts using (customer_id) join sizes using (cohort)
group by 1, 2
"""
