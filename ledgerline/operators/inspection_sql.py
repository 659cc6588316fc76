"""Plain SQL (DuckDB dialect) stating what the run-inspection queries return."""

from ledgerline.operators.order_sql import RAW_ORDERS_CTE

_PREVIEW = """
select f.dataset_id, f.path,
       substring(string_agg(l.line || chr(10), '' order by l.line_no), 1, {n}) as preview
from (select dataset_id, min(file_path) as path from order_lines group by 1) f
join order_lines l on l.file_path = f.path and l.dataset_id = f.dataset_id
group by 1, 2
"""

RAW_PREVIEW_SQL = _PREVIEW.format(n=1200)
PREFLIGHT_PREVIEW_SQL = _PREVIEW.format(n=1600)

LISTED_PARTS_SQL = """
select dataset_id, file_name, path, size_bytes from output_files
where strpos(file_name, '/') = 0 and starts_with(file_name, 'part-') and ends_with(file_name, '.parquet')
  and size_bytes > 0
"""

FIRST_PARTS_SQL = f"""
select dataset_id, rank, file_name from (
  select dataset_id, file_name, row_number() over (partition by dataset_id order by encode(file_name))::int as rank
  from ({LISTED_PARTS_SQL})
) where rank <= 5
"""

OUTPUT_STATUS_SQL = f"""
with p as (select dataset_id, count(*) as parts from ({LISTED_PARTS_SQL}) group by 1),
     f as (select dataset_id, list(file_name order by rank) as names from ({FIRST_PARTS_SQL}) group by 1)
select d.dataset_id,
       case when not d.output_exists then 'missing' when coalesce(p.parts, 0) = 0 then 'no_parts' else 'ready' end as state,
       coalesce(p.parts, 0)::bigint as parts,
       case when d.output_exists and coalesce(p.parts, 0) > 0 then f.names end as first_parts
from datasets d left join p using (dataset_id) left join f using (dataset_id)
"""

METRICS_FILES_SQL = r"""
with b as (
  select path, dataset_id, written_at, trim(body, ' ' || chr(9) || chr(10) || chr(13)) as t from metric_files
), o as (
  select *, case when json_valid(t) and json_type(t::json) = 'OBJECT' then t::json end as j from b
)
select path, dataset_id, written_at, j is not null as parse_ok,
       case when json_type(j, '$.input_rows') in ('BIGINT', 'UBIGINT') then (j->>'$.input_rows')::bigint end as input_rows,
       case when json_type(j, '$.curated_rows') in ('BIGINT', 'UBIGINT') then (j->>'$.curated_rows')::bigint end as curated_rows,
       case when json_type(j, '$.high_value_orders') in ('BIGINT', 'UBIGINT') then (j->>'$.high_value_orders')::bigint end
         as high_value_orders,
       case when json_type(j, '$.total_revenue') in ('BIGINT', 'UBIGINT', 'DOUBLE') then (j->>'$.total_revenue')::double end
         as total_revenue,
       case when json_type(j, '$.output_path') = 'VARCHAR' then j->>'$.output_path' end as output_path
from o
"""

LATEST_METRICS_SQL = f"""
with m as (
  select *, row_number() over (partition by dataset_id order by written_at desc, encode(path) desc) as rn
  from ({METRICS_FILES_SQL})
)
select d.dataset_id, m.path is not null as has_metrics, m.parse_ok, m.written_at, m.input_rows, m.curated_rows,
       m.high_value_orders, m.total_revenue, m.output_path
from datasets d left join (select * from m where rn = 1) m using (dataset_id)
"""

DESCRIBE_ASSETS_SQL = """
select dataset_id,
       string_agg('- ' || label || ': ' || coalesce(location, ''), chr(10) order by position) as inventory,
       count(*)::int as lines
from assets group by 1
"""

QUESTION_PROMPTS_SQL = """
select question_id, dataset_id,
       coalesce(question, 'What is this demo stack made of, what data does the Spark job read, and what should I inspect after a run?')
         as prompt
from questions
"""

QUESTION_CONTEXT_SQL = f"""
select q.question_id, q.dataset_id, q.prompt, p.preview, a.inventory, coalesce(m.has_metrics, false) as has_metrics,
       m.input_rows, m.curated_rows, m.high_value_orders, m.total_revenue
from ({QUESTION_PROMPTS_SQL}) q
left join ({RAW_PREVIEW_SQL}) p using (dataset_id)
left join ({DESCRIBE_ASSETS_SQL}) a using (dataset_id)
left join ({LATEST_METRICS_SQL}) m using (dataset_id)
"""

RUN_SUMMARY_CONTEXT_SQL = f"""
select s.dataset_id, s.state, s.parts, s.first_parts, m.has_metrics, m.input_rows, m.curated_rows,
       m.high_value_orders, m.total_revenue, p.preview
from ({OUTPUT_STATUS_SQL}) s
left join ({LATEST_METRICS_SQL}) m using (dataset_id)
left join ({PREFLIGHT_PREVIEW_SQL}) p using (dataset_id)
"""

_ACTUAL = RAW_ORDERS_CTE + """
, actual as (
  select r.dataset_id,
         count(*) filter (where not blank)::bigint as input_rows,
         count(*) filter (where not blank and customer_id is not null)::bigint as curated_rows,
         coalesce(max(c.hv), 0)::bigint as high_value_orders,
         max(c.rev) as total_revenue
  from raw r left join (
    select dataset_id, count(*) filter (where is_high_value) as hv, sum(gross_revenue::decimal(38, 2))::double as rev
    from curated_all group by 1
  ) c using (dataset_id)
  group by 1 having count(*) filter (where not blank) > 0
)
"""

METRICS_DRIFT_SQL = _ACTUAL + f"""
select m.dataset_id,
       m.input_rows as stored_input_rows, coalesce(a.input_rows, 0)::bigint as actual_input_rows,
       m.curated_rows as stored_curated_rows, coalesce(a.curated_rows, 0)::bigint as actual_curated_rows,
       m.high_value_orders as stored_high_value_orders, coalesce(a.high_value_orders, 0)::bigint as actual_high_value_orders,
       m.total_revenue as stored_total_revenue, a.total_revenue as actual_total_revenue,
       coalesce(m.input_rows = coalesce(a.input_rows, 0) and m.curated_rows = coalesce(a.curated_rows, 0)
                and m.high_value_orders = coalesce(a.high_value_orders, 0), false)
       and ((m.total_revenue is null and a.total_revenue is null)
            or coalesce(abs(m.total_revenue - a.total_revenue) <= 0.005, false)) as matches
from ({LATEST_METRICS_SQL}) m left join actual a using (dataset_id)
where m.parse_ok
"""

UPSERT_METRICS_SQL = _ACTUAL + f"""
, fresh as (select a.*, d.output_path from actual a left join datasets d using (dataset_id))
select coalesce(n.dataset_id, s.dataset_id) as dataset_id,
       case when n.dataset_id is not null then 'recomputed' else 'stored' end as source,
       case when n.dataset_id is not null then n.input_rows else s.input_rows end as input_rows,
       case when n.dataset_id is not null then n.curated_rows else s.curated_rows end as curated_rows,
       case when n.dataset_id is not null then n.high_value_orders else s.high_value_orders end as high_value_orders,
       case when n.dataset_id is not null then n.total_revenue else s.total_revenue end as total_revenue,
       case when n.dataset_id is not null then n.output_path else s.output_path end as output_path
from ({LATEST_METRICS_SQL}) s full join fresh n using (dataset_id)
"""

FOLDER_HYGIENE_SQL = r"""
with f as (
  select dataset_id, file_name, size_bytes,
         strpos(file_name, '/') = 0 as direct,
         strpos(file_name, '/') = 0 and starts_with(file_name, 'part-') and ends_with(file_name, '.parquet')
           and size_bytes > 0 as listed,
         string_split(file_name, '/')[-1] as seg
  from output_files
)
select d.dataset_id,
       count(f.file_name)::bigint as files,
       count(*) filter (where listed)::bigint as parts,
       count(*) filter (where direct and starts_with(file_name, 'part-') and ends_with(file_name, '.parquet')
                        and size_bytes = 0)::bigint as empty_parts,
       count(*) filter (where starts_with(seg, '.') and ends_with(seg, '.crc'))::bigint as checksums,
       count(*) filter (where starts_with(file_name, '_temporary/'))::bigint as temporary_files,
       coalesce(bool_or(file_name = '_SUCCESS'), false) as has_success,
       count(distinct case when listed then
         case when regexp_matches(file_name, '^part-\d+-(.+?)-c\d+\..+$')
              then 'id:' || regexp_extract(file_name, '^part-\d+-(.+?)-c\d+\..+$', 1)
              else 'name:' || file_name end end)::bigint as write_ids
from datasets d left join f using (dataset_id)
where d.output_exists
group by d.dataset_id
"""

METRICS_HISTORY_SQL = f"""
with parsed as ({METRICS_FILES_SQL.replace("metric_files", "metrics_log")}), pairs as (
  select d.path, p.path as previous_path, p.curated_rows, p.total_revenue,
         row_number() over (partition by d.path order by p.written_at desc, p.path desc) as nearest
  from parsed d join parsed p on p.dataset_id = d.dataset_id and p.parse_ok and (p.written_at, p.path) < (d.written_at, d.path)
)
select d.path, d.dataset_id, d.written_at, d.parse_ok, d.curated_rows, d.total_revenue, p.previous_path,
       p.curated_rows as previous_curated_rows, p.total_revenue as previous_total_revenue,
       d.curated_rows - p.curated_rows as curated_rows_change, d.total_revenue - p.total_revenue as total_revenue_change
from parsed d left join pairs p on p.path = d.path and p.nearest = 1
"""

ROW_RECONCILIATION_SQL = f"""
with latest as ({LATEST_METRICS_SQL}), parts as (
  select f.dataset_id, f.modified_at, r.row_count
  from output_files f left join part_footers r on r.path = f.path
  where f.file_name like 'part-%.parquet' and f.file_name not like '%/%'
), counted as (
  select d.dataset_id, count(p.dataset_id) as parts, count(*) filter (where p.dataset_id is not null and p.row_count is null) as unreadable_parts,
         coalesce(sum(p.row_count), 0)::bigint as part_rows, any_value(l.curated_rows) as stored_curated_rows,
         case when any_value(l.written_at) is not null then count(*) filter (where p.modified_at > l.written_at) end as parts_after_metrics
  from datasets d left join parts p using (dataset_id) left join latest l using (dataset_id)
  where d.output_exists group by 1
)
select *, case when stored_curated_rows is not null then stored_curated_rows = part_rows and unreadable_parts = 0 end as matches
from counted
"""
