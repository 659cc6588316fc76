"""Plain SQL (DuckDB dialect) stating what the lineage queries return."""

DISTINCT_EVENTS_SQL = """
select run.run_id as run_id, event_type, event_time, job.namespace as namespace, job.name as job_name,
       inputs, outputs, min(received_at) as first_received_at, count(*)::bigint as deliveries
from lineage_events group by event_type, event_time, run, job, inputs, outputs
"""

LINEAGE_EDGES_SQL = """
with p as (
  select e.event_type, e.event_time, e.job, unnest(e.inputs) as i, o
  from (select *, unnest(outputs) as o from lineage_events) e
)
select job.namespace as namespace, job.name as job,
       i.namespace || '://' || i.name as input_uri, o.namespace || '://' || o.name as output_uri,
       max(case when event_type = 'COMPLETE' then event_time end) as last_completed_at
from p group by 1, 2, 3, 4
"""

RUN_STATES_SQL = """
with r as (
  select run.run_id as run_id, min(job.namespace) as namespace, min(job.name) as job_name,
         min(case when event_type = 'START' then event_time end) as started_at,
         max(case when event_type in ('COMPLETE', 'FAIL') then event_time end) as ended_at,
         arg_max(case when event_type in ('COMPLETE', 'FAIL') then event_type end,
                 case when event_type in ('COMPLETE', 'FAIL') then
                   strftime(event_time, '%Y%m%d%H%M%S%f') || (event_type = 'COMPLETE')::int end) as end_type,
         arg_max(event_type, strftime(event_time, '%Y%m%d%H%M%S%f') || event_type) as last_type
  from lineage_events group by 1
)
select run_id, namespace, job_name, coalesce(end_type, last_type) as state, started_at, ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 as duration_seconds
from r
"""

JOB_FAILURE_RATES_SQL = f"""
select namespace, job_name, count(*)::bigint as runs,
       count(*) filter (where state = 'COMPLETE')::bigint as completed,
       count(*) filter (where state = 'FAIL')::bigint as failed,
       count(*) filter (where state is null or state not in ('COMPLETE', 'FAIL'))::bigint as unfinished,
       case when count(*) filter (where state in ('COMPLETE', 'FAIL')) > 0
            then (count(*) filter (where state = 'FAIL'))::double / count(*) filter (where state in ('COMPLETE', 'FAIL'))
       end as failure_rate
from ({RUN_STATES_SQL}) group by 1, 2
"""

UPSTREAM_CLOSURE_SQL = f"""
with recursive g as (
  select distinct input_uri as src, output_uri as dst from ({LINEAGE_EDGES_SQL})
  where input_uri is not null and output_uri is not null
),
walk(dataset_uri, upstream_uri, hops) using key (dataset_uri, upstream_uri) as (
  select dst, src, 1 from g where src <> dst
  union
  select w.dataset_uri, g.src, w.hops + 1 from walk w join g on g.dst = w.upstream_uri
  where g.src <> w.dataset_uri and w.hops < 1000
)
select dataset_uri, upstream_uri, min(hops)::int as hops from walk group by 1, 2
"""

DECLARED_COVERAGE_SQL = f"""
with e as (select input_uri, output_uri, max(last_completed_at) as last_completed_at
           from ({LINEAGE_EDGES_SQL}) group by 1, 2)
select d.dataset_id, 'file://' || d.input_path as input_uri, 'file://' || d.output_path as output_uri,
       e.input_uri is not null as observed, e.last_completed_at
from datasets d left join e on e.input_uri = 'file://' || d.input_path and e.output_uri = 'file://' || d.output_path
"""

ARRIVAL_LAG_SQL = """
with e as (
  select job.namespace as namespace, event_type, event_time, run, job, inputs, outputs,
         (epoch_us(received_at) - epoch_us(event_time)) / 1000000.0 as lag
  from lineage_events
), per as (
  select namespace, count(*) as d, count(*) filter (where lag > 3600) as late, max(lag) as max_lag
  from e group by namespace, event_type, event_time, run, job, inputs, outputs
)
select namespace, sum(d)::bigint as deliveries, count(*)::bigint as events, (sum(d) - count(*))::bigint as redeliveries,
       sum(late)::bigint as late_deliveries, max(max_lag)::double as max_lag_seconds
from per group by namespace
"""

RUN_EDGES_SQL = f"""
with s as ({RUN_STATES_SQL}),
p as (
  select distinct e.run.run_id as run_id, i.namespace || '://' || i.name as input_uri,
         o.namespace || '://' || o.name as output_uri
  from (select run, unnest(inputs) as i, outputs from lineage_events) e, unnest(e.outputs) as u(o)
)
select p.run_id, s.namespace, s.job_name as job, p.input_uri, p.output_uri, s.state, s.ended_at
from p join s on p.run_id is not distinct from s.run_id
"""

LAST_WRITER_SQL = """
with w as (
  select run.run_id as run_id, job, event_time, o.namespace || '://' || o.name as dataset_uri
  from (select *, unnest(outputs) as o from lineage_events where event_type = 'COMPLETE')
), r as (
  select *, row_number() over (partition by dataset_uri
                               order by event_time desc nulls last, encode(run_id) desc nulls last) as rn
  from w
), g as (
  select dataset_uri, max(event_time) as last_completed_at, count(distinct run_id)::bigint as completed_runs
  from w group by 1
)
select g.dataset_uri, r.run_id as last_run_id, r.job.namespace as namespace, r.job.name as job,
       g.last_completed_at, g.completed_runs
from g join r on r.dataset_uri is not distinct from g.dataset_uri and r.rn = 1
"""

OVERLAPPING_RUNS_SQL = """
with spans as (
  select run.run_id as run_id, min(event_time) as s, max(event_time) as e from lineage_events group by 1
), writes as (
  select distinct run.run_id as run_id, unnest(outputs) as o from lineage_events
), w as (
  select run_id, o.namespace || '://' || o.name as output_uri, s, e from writes join spans using (run_id)
  where o.namespace || '://' || o.name is not null
)
select a.output_uri, a.run_id as first_run_id, b.run_id as second_run_id,
       (epoch_us(least(a.e, b.e)) - epoch_us(b.s)) / 1000000.0 as overlap_seconds
from w a join w b on a.output_uri = b.output_uri and (a.s < b.s or (a.s = b.s and a.run_id < b.run_id))
where b.s < least(a.e, b.e)
"""
