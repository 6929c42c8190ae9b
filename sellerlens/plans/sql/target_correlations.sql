WITH b AS (SELECT * FROM applications a LEFT JOIN loan_outcomes o ON a.application_id = o.id),
l AS (SELECT 'rule_1' AS feature, CAST(rule_1 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_2' AS feature, CAST(rule_2 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_3' AS feature, CAST(rule_3 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_4' AS feature, CAST(rule_4 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_5' AS feature, CAST(rule_5 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_6' AS feature, CAST(rule_6 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_7' AS feature, CAST(rule_7 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_8' AS feature, CAST(rule_8 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_9' AS feature, CAST(rule_9 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_10' AS feature, CAST(rule_10 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_11' AS feature, CAST(rule_11 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_12' AS feature, CAST(rule_12 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_13' AS feature, CAST(rule_13 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_14' AS feature, CAST(rule_14 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_15' AS feature, CAST(rule_15 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_16' AS feature, CAST(rule_16 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_17' AS feature, CAST(rule_17 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_18' AS feature, CAST(rule_18 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_19' AS feature, CAST(rule_19 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_20' AS feature, CAST(rule_20 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_21' AS feature, CAST(rule_21 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_22' AS feature, CAST(rule_22 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_23' AS feature, CAST(rule_23 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_24' AS feature, CAST(rule_24 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_25' AS feature, CAST(rule_25 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_26' AS feature, CAST(rule_26 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_27' AS feature, CAST(rule_27 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_28' AS feature, CAST(rule_28 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_29' AS feature, CAST(rule_29 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_30' AS feature, CAST(rule_30 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_31' AS feature, CAST(rule_31 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_32' AS feature, CAST(rule_32 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_33' AS feature, CAST(rule_33 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_34' AS feature, CAST(rule_34 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_35' AS feature, CAST(rule_35 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_36' AS feature, CAST(rule_36 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_37' AS feature, CAST(rule_37 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_38' AS feature, CAST(rule_38 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_39' AS feature, CAST(rule_39 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_40' AS feature, CAST(rule_40 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_41' AS feature, CAST(rule_41 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_42' AS feature, CAST(rule_42 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_43' AS feature, CAST(rule_43 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_44' AS feature, CAST(rule_44 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_45' AS feature, CAST(rule_45 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_46' AS feature, CAST(rule_46 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_47' AS feature, CAST(rule_47 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_48' AS feature, CAST(rule_48 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_49' AS feature, CAST(rule_49 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_50' AS feature, CAST(rule_50 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_51' AS feature, CAST(rule_51 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_52' AS feature, CAST(rule_52 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_53' AS feature, CAST(rule_53 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_54' AS feature, CAST(rule_54 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_55' AS feature, CAST(rule_55 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_56' AS feature, CAST(rule_56 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_57' AS feature, CAST(rule_57 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_58' AS feature, CAST(rule_58 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_59' AS feature, CAST(rule_59 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_60' AS feature, CAST(rule_60 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_61' AS feature, CAST(rule_61 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_62' AS feature, CAST(rule_62 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_63' AS feature, CAST(rule_63 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_64' AS feature, CAST(rule_64 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_65' AS feature, CAST(rule_65 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_66' AS feature, CAST(rule_66 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_67' AS feature, CAST(rule_67 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_68' AS feature, CAST(rule_68 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_69' AS feature, CAST(rule_69 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_70' AS feature, CAST(rule_70 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_71' AS feature, CAST(rule_71 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_72' AS feature, CAST(rule_72 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_73' AS feature, CAST(rule_73 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_74' AS feature, CAST(rule_74 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_75' AS feature, CAST(rule_75 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_76' AS feature, CAST(rule_76 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_77' AS feature, CAST(rule_77 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_78' AS feature, CAST(rule_78 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_79' AS feature, CAST(rule_79 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_80' AS feature, CAST(rule_80 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_81' AS feature, CAST(rule_81 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_82' AS feature, CAST(rule_82 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_83' AS feature, CAST(rule_83 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_84' AS feature, CAST(rule_84 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_85' AS feature, CAST(rule_85 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_86' AS feature, CAST(rule_86 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_87' AS feature, CAST(rule_87 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_88' AS feature, CAST(rule_88 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_89' AS feature, CAST(rule_89 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_90' AS feature, CAST(rule_90 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_91' AS feature, CAST(rule_91 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_92' AS feature, CAST(rule_92 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_93' AS feature, CAST(rule_93 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_94' AS feature, CAST(rule_94 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_95' AS feature, CAST(rule_95 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_96' AS feature, CAST(rule_96 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_97' AS feature, CAST(rule_97 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_98' AS feature, CAST(rule_98 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_99' AS feature, CAST(rule_99 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_100' AS feature, CAST(rule_100 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_101' AS feature, CAST(rule_101 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_102' AS feature, CAST(rule_102 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_103' AS feature, CAST(rule_103 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_104' AS feature, CAST(rule_104 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_105' AS feature, CAST(rule_105 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_106' AS feature, CAST(rule_106 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_107' AS feature, CAST(rule_107 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_108' AS feature, CAST(rule_108 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_109' AS feature, CAST(rule_109 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_110' AS feature, CAST(rule_110 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_111' AS feature, CAST(rule_111 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_112' AS feature, CAST(rule_112 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_113' AS feature, CAST(rule_113 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_114' AS feature, CAST(rule_114 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_115' AS feature, CAST(rule_115 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_116' AS feature, CAST(rule_116 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_117' AS feature, CAST(rule_117 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_118' AS feature, CAST(rule_118 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_119' AS feature, CAST(rule_119 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_120' AS feature, CAST(rule_120 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_121' AS feature, CAST(rule_121 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_122' AS feature, CAST(rule_122 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_123' AS feature, CAST(rule_123 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_124' AS feature, CAST(rule_124 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_125' AS feature, CAST(rule_125 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_126' AS feature, CAST(rule_126 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_127' AS feature, CAST(rule_127 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_128' AS feature, CAST(rule_128 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_129' AS feature, CAST(rule_129 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_130' AS feature, CAST(rule_130 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_131' AS feature, CAST(rule_131 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_132' AS feature, CAST(rule_132 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_133' AS feature, CAST(rule_133 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_134' AS feature, CAST(rule_134 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_135' AS feature, CAST(rule_135 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_136' AS feature, CAST(rule_136 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_137' AS feature, CAST(rule_137 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_138' AS feature, CAST(rule_138 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_139' AS feature, CAST(rule_139 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_140' AS feature, CAST(rule_140 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_141' AS feature, CAST(rule_141 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_142' AS feature, CAST(rule_142 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_143' AS feature, CAST(rule_143 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_144' AS feature, CAST(rule_144 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_145' AS feature, CAST(rule_145 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_146' AS feature, CAST(rule_146 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_147' AS feature, CAST(rule_147 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_148' AS feature, CAST(rule_148 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_149' AS feature, CAST(rule_149 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_150' AS feature, CAST(rule_150 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_151' AS feature, CAST(rule_151 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_152' AS feature, CAST(rule_152 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_153' AS feature, CAST(rule_153 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_154' AS feature, CAST(rule_154 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_155' AS feature, CAST(rule_155 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_156' AS feature, CAST(rule_156 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_157' AS feature, CAST(rule_157 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_158' AS feature, CAST(rule_158 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_159' AS feature, CAST(rule_159 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_160' AS feature, CAST(rule_160 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_161' AS feature, CAST(rule_161 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_162' AS feature, CAST(rule_162 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_163' AS feature, CAST(rule_163 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_164' AS feature, CAST(rule_164 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_165' AS feature, CAST(rule_165 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_166' AS feature, CAST(rule_166 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_167' AS feature, CAST(rule_167 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_168' AS feature, CAST(rule_168 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_169' AS feature, CAST(rule_169 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'rule_170' AS feature, CAST(rule_170 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'surplus_60' AS feature, CAST(surplus_60 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b
      UNION ALL SELECT 'ltv_60' AS feature, CAST(ltv_60 AS DOUBLE) AS v, CAST(dpd_20_75 AS DOUBLE) AS d, CAST(fpd_30 AS DOUBLE) AS p FROM b),
c AS (SELECT feature,
  CASE WHEN regr_sxx(p, v) > 0 AND regr_syy(p, v) > 0 THEN regr_sxy(p, v) / sqrt(regr_sxx(p, v) * regr_syy(p, v)) END AS corr_fpd_30,
  CASE WHEN regr_sxx(d, v) > 0 AND regr_syy(d, v) > 0 THEN regr_sxy(d, v) / sqrt(regr_sxx(d, v) * regr_syy(d, v)) END AS corr_dpd_20_75
  FROM l GROUP BY 1),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY round(corr_dpd_20_75, 12) DESC NULLS LAST, feature) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 15
