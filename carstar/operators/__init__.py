"""DataFrame operators: cleansing, currency, star schema, quality checks, reports, dashboard."""
