-- uses: couponed_invoice_sequence
SELECT dim_subscription_key, dim_coupon_key, coupon_type
FROM couponed_invoice_sequence
WHERE invoice_number = 1
