SELECT *
FROM (
    VALUES
        ('0-3 days', -1, 3),
        ('4-5 days', 3, 5),
        ('6-7 days', 5, 7),
        ('8-10 days', 7, 10),
        ('10+ days', 10, 1e9)
) AS bands (delivery_bucket, above, up_to)
