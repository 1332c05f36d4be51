WITH per_key AS (
    SELECT entity, attribute, key, count(DISTINCT nullif(value, '')) AS versions
    FROM $named_entities AS named
    JOIN $entity_attributes USING (entity)
    JOIN $staged_cells AS cells ON cells.arrival_no = named.arrival_no AND column_name = attribute
    GROUP BY ALL
)
SELECT
    entity,
    attribute,
    count(versions) AS key_count,
    count(*) FILTER (WHERE versions > 1) AS conflicting_keys
FROM $entity_attributes LEFT JOIN per_key USING (entity, attribute)
GROUP BY ALL
