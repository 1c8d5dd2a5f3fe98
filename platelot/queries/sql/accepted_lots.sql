SELECT via, msg_offset,
       record['latitude']::DOUBLE AS latitude,
       record['longitude']::DOUBLE AS longitude,
       record['address'] AS address,
       record['zipcode'] AS zipcode,
       record['borough'] AS borough,
       record['assesstot']::DOUBLE AS assesstot,
       record['yearbuilt']::INTEGER AS yearbuilt,
       record['sanitboro']::INTEGER AS sanitboro,
       record['policeprct']::INTEGER AS policeprct,
       record['comarea']::DOUBLE AS comarea,
       record['retailarea']::DOUBLE AS retailarea,
       record['unitstotal']::INTEGER AS unitstotal,
       record['bbl']::BIGINT AS bbl
FROM ${decoded_payloads}
WHERE feed = 'lots' AND reason IS NULL
