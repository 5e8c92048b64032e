TIMESTAMPTZ '2024-03-01 00:00:00+00'
