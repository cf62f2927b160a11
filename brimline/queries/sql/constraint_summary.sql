SELECT count(*) AS outlets, count(*) FILTER (is_constrained) AS constrained_outlets,
    outlets - constrained_outlets AS training_outlets,
    constrained_outlets / nullif(outlets, 0) AS constrained_share,
    avg(uplift) FILTER (is_constrained) AS mean_uplift
FROM capacity_uplift
