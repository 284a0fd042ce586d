-- Order lines totalled by the customer's nation and region.
SELECT r_name AS region_name, n_name AS nation_name,
    count(*) AS line_count,
    sum(l_quantity) AS total_quantity,
    sum(l_extendedprice) AS revenue
FROM lineitem
JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY ALL
