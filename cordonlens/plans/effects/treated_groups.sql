SELECT unnest([1, 2, 3]) AS number, unnest(['inside', 'entering', 'exiting']) AS grp
