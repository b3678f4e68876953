WITH models(model, layer, kind, usual_schema, row_count) AS (VALUES
    ('fund_extract', 'BRONZE', 'table', 'SEEDS', (SELECT count(*) FROM fund_extract)),
    ('stage_fund_events', 'BRONZE', 'view', 'RAW', (SELECT count(*) FROM stage_fund_events)),
    ('fund_events_checked', 'SILVER', 'view', 'ANALYTICS_STAGING', (SELECT count(*) FROM fund_events_checked)),
    ('dim_funds', 'GOLD', 'table', 'ANALYTICS', (SELECT count(*) FROM dim_funds))
)
SELECT target, model, kind, layer || if(target = 'prod', '_PROD', '_DEV') AS database_name,
       CASE WHEN target LIKE 'ci%' THEN 'UNKNOWN_PR' WHEN target LIKE 'ops%' THEN 'OPS_MAIN' ELSE usual_schema END
           AS schema_name,
       row_count
FROM (SELECT *, unnest(['dev', 'prod', 'ci_dev', 'ci_prod', 'ops_dev', 'ops_prod']) AS target FROM models)
