WITH {{ waiting_rows }},
{{ cleaned_rows }}
SELECT * FROM accepted
