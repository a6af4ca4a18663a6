-- The billing system's status codes, under the lifecycle class that each stands for.
SELECT unnest(codes) AS status, lifecycle_class
FROM (
    VALUES
        ('CANCELLED', ['CANCELLED', 'TO DELETE', 'LOST']),
        ('SUSPENDED', ['SUSPENDED', 'UNPAID', 'AWAITING PAYMENT']),
        ('IN_TRANSITION', [
            'MAINTENANCE CHANGED', 'OWNER CHANGED', 'OWNER CHANGE IN PROGRESS', 'TOWEPANEL',
            'PRE-WAIVED', 'TO VERIFY'
        ])
) AS classes(lifecycle_class, codes)
