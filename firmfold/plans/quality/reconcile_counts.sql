WITH listed AS (SELECT domain, country_name, city, lower(name) FROM (${companies})),
kept AS (SELECT domain, country_name, city, lower(company_name) FROM (${addresses}))
SELECT (SELECT count(*) FROM (FROM listed EXCEPT FROM kept)) AS companies_not_in_addresses,
       (SELECT count(*) FROM (FROM kept EXCEPT FROM listed)) AS addresses_not_in_companies
