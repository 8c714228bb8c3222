SELECT inquiry_id, listing_id, visitor_id, ts, channel, message, props FROM inquiries
QUALIFY row_number() OVER (PARTITION BY inquiry_id
                           ORDER BY ts, message NULLS LAST, listing_id, visitor_id, channel NULLS LAST, props NULLS LAST) = 1
