TIMESTAMPTZ '2024-01-15 00:00:00+00'
