-- uses: message_outbox
SELECT report_date, card_key, phone,
       CASE WHEN phone = '2025550199'
                THEN 'ValueError: the recipient has no phone of their own'
            WHEN NOT regexp_full_match(phone, '[0-9]{10}')
                THEN 'ValueError: the destination does not have 10 digits'
       END AS error,
       if(error IS NULL, 'sent', 'failed') AS status,
       if(error IS NULL, 1, 2) AS runs_tried
FROM message_outbox
WHERE has_card
