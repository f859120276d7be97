WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS product_id, unnest([product_b, product_a]) AS partner
    FROM product_pair_affinity WHERE orders_together * 10 >= greatest(orders_a, orders_b)
), reached AS (
    SELECT product_id, product_id AS member FROM links
    UNION
    SELECT reached.product_id, partner FROM reached JOIN links ON links.product_id = member
)
SELECT product_id, min(member) AS family_id, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE links.product_id = reached.product_id) AS link_count
FROM reached GROUP BY product_id
