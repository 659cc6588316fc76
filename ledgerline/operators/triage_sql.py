"""Plain SQL (DuckDB dialect) for the triage queries that need no Python decoding."""

TICKET_PROMPTS_SQL = """
select ticket_id,
       coalesce(ticket, 'The nightly Spark transform failed and no curated orders dataset was produced.') as prompt
from tickets
"""

MODEL_CALL_OUTCOMES_SQL = """
with t as (
  select model, ticket_id, count(*) as calls, count(*) filter (where response is null) as failed,
         sum(latency_ms) as lat, count(latency_ms) as timed, max(latency_ms) as mx
  from responses group by 1, 2
)
select model, sum(calls)::bigint as calls, sum(failed)::bigint as failed, count(*)::bigint as tickets,
       count(*) filter (where calls > 1)::bigint as retried_tickets, sum(lat)::double / sum(timed) as mean_latency_ms,
       max(mx)::int as max_latency_ms
from t group by model
"""

STRIPPED_RESPONSES_SQL = r"""
with t as (
  select response_id, regexp_replace(response, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') as c from responses
), u as (
  select response_id, c, regexp_replace(c, '^`+|`+$', '', 'g') as uf from t
)
select response_id,
       case when starts_with(c, '```') then
         case when lower(substring(uf, 1, 4)) = 'json'
              then regexp_replace(substring(uf, 5), '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') else uf end
       else c end as cleaned
from u
"""

REPEATED_PROMPTS_SQL = f"""
with p as (
  select t.ticket_id, t.submitted_at, t.requester, q.prompt
  from tickets t join ({TICKET_PROMPTS_SQL}) q using (ticket_id)
), g as (
  select prompt, count(*)::bigint as tickets, count(distinct requester)::bigint as requesters,
         min(submitted_at) as first_submitted_at, max(submitted_at) as last_submitted_at
  from p group by prompt having count(*) >= 2
), f as (
  select prompt, ticket_id as first_ticket_id from (
    select *, row_number() over (partition by prompt order by submitted_at asc nulls last, ticket_id) as rn from p
  ) where rn = 1
)
select f.first_ticket_id, g.tickets, g.requesters, g.first_submitted_at, g.last_submitted_at,
       length(g.prompt)::int as prompt_chars, g.prompt
from g join f using (prompt)
"""
