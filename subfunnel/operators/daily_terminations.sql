-- uses: terminations_per_record, terminations_per_contract
SELECT 'braintree' AS platform_group, * FROM terminations_per_record
UNION ALL
SELECT 'other' AS platform_group, * FROM terminations_per_contract
