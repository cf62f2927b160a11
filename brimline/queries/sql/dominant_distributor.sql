WITH own AS (
    SELECT outlet_id, distributor_id, count(*) AS txn_rows
    FROM kept_transactions
    GROUP BY outlet_id, distributor_id
    QUALIFY row_number() OVER (PARTITION BY outlet_id ORDER BY count(*) DESC, distributor_id) = 1
), commonest AS (
    SELECT distributor_id FROM own GROUP BY 1 ORDER BY count(*) DESC, distributor_id LIMIT 1
)
SELECT outlet_id,
    coalesce(own.distributor_id, (SELECT * FROM commonest), 'DIST_W_01') AS distributor_id,
    coalesce(own.txn_rows, 0) AS txn_rows, own.txn_rows IS NULL AS imputed
FROM kept_outlets LEFT JOIN own USING (outlet_id)
