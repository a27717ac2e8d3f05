"""Reference DuckDB SQL for the monitoring jobs. Tests compare the Spark output against it."""

RESOURCE_USAGE = """
    WITH recent AS (
        SELECT entity_kind = 'cluster' AS is_cluster, entity_id,
               if(isfinite(cpu_usage), cpu_usage, 0) AS cpu,
               if(isfinite(memory_percent), memory_percent, 0) AS memory,
               if(isfinite(hdfs_percent), hdfs_percent, 0) AS disk
        FROM metric_samples
        WHERE entity_kind IN ('database', 'cluster')
          AND created_at BETWEEN '2026-04-12 20:00:00' AND '2026-04-13 20:00:00'
    ),
    means AS (
        SELECT count(DISTINCT entity_id) FILTER (NOT is_cluster) AS db_count,
               count(DISTINCT entity_id) FILTER (is_cluster) AS cluster_count,
               count(*) AS total_metrics, avg(cpu) FILTER (is_cluster) AS cpu_usage,
               if(avg(memory) FILTER (is_cluster) > 0, avg(memory) FILTER (is_cluster),
                  avg(memory) FILTER (NOT is_cluster)) AS memory_usage,
               avg(disk) FILTER (is_cluster) AS disk_usage
        FROM recent
    )
    SELECT db_count, cluster_count, total_metrics,
           round(coalesce(COLUMNS('_usage$'), 0)::decimal(38,8), 1)::double
    FROM means"""

METRIC_HISTORY = """
    SELECT entity_kind, entity_id,
           row_number() OVER (
               PARTITION BY entity_kind, entity_id ORDER BY sampled_at DESC, sample_id DESC
           ) AS list_position,
           * EXCLUDE (entity_kind, entity_id, created_at)
    FROM metric_samples QUALIFY list_position <= 100"""

LATEST_METRICS = (
    f"SELECT * EXCLUDE (list_position) FROM ({METRIC_HISTORY}) WHERE list_position = 1"
)

SOURCE_SUMMARY = """
    SELECT count(*) AS total_sources, count(*) FILTER (is_connected) AS online_sources,
           count(*) FILTER (is_connected IS NOT TRUE) AS offline_sources,
           count(*) FILTER (is_default) AS default_sources,
           avg(latency) FILTER (latency <> 0) AS avg_latency
    FROM datasources WHERE is_active"""

SEARCH_SOURCES = """
    SELECT row_number() OVER (ORDER BY is_default DESC, updated_at DESC, datasource_id)
               AS list_position,
           datasource_id, source_name, source_type, host, database_name, is_default, updated_at,
           count(*) OVER () AS total
    FROM datasources
    WHERE is_active AND lower(source_type) = 'mysql' AND is_connected IS NOT TRUE
      AND (source_name ILIKE '%ward%' OR host ILIKE '%ward%' OR database_name ILIKE '%ward%')
    QUALIFY list_position <= 100"""

SOURCE_USAGE_STATS = """
    SELECT datasource_id, operation_type, count(*) AS total_operations,
           count(*) FILTER (success) AS successful_operations,
           count(*) FILTER (NOT success) AS failed_operations,
           coalesce(avg(success::int), 0) AS success_rate,
           coalesce(sum(duration), 0)::bigint AS total_duration,
           coalesce(avg(duration), 0) AS average_duration
    FROM datasource_usage
    WHERE created_at BETWEEN '2026-04-06 20:00:00' AND '2026-04-13 20:00:00'
    GROUP BY CUBE (datasource_id, operation_type)"""

USAGE_HISTORY = """
    SELECT datasource_id,
           row_number() OVER (PARTITION BY datasource_id ORDER BY created_at DESC, usage_id DESC)
               AS list_position,
           * EXCLUDE (datasource_id)
    FROM datasource_usage QUALIFY list_position <= 50"""
